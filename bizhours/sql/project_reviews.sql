-- Every review row: id, business id and cool votes.
SELECT review_id, business_id, cool FROM review
