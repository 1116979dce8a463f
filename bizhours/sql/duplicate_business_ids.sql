-- Listing ids occurring in more than one row.
SELECT business_id, count(*) AS copies FROM business GROUP BY business_id HAVING count(*) >= 2
