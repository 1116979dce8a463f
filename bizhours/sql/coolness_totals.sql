-- Sum of positive cool votes per reviewed business id.
SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
FROM review
WHERE cool > 0 AND business_id IS NOT NULL
GROUP BY business_id
