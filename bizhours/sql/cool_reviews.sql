-- Review rows with at least one cool vote.
SELECT review_id, business_id, cool FROM review WHERE cool > 0
