-- Reviewed business ids no listing row has, with review rows and positive cool votes.
SELECT business_id, count(*) AS reviews,
       CAST(coalesce(sum(cool) FILTER (WHERE cool > 0), 0) AS BIGINT) AS positive_cool
FROM review
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
GROUP BY business_id
