-- Review ids occurring in more than one row.
SELECT review_id, count(*) AS copies FROM review GROUP BY review_id HAVING count(*) >= 2
