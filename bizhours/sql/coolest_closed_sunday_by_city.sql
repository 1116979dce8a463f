-- Per state and city, the Sunday-closed trading listing with hours carrying the most positive
-- cool votes; ties go to the smallest business id.
WITH candidates AS (
    SELECT DISTINCT business_id, state, city, postal_code
    FROM business
    WHERE hours IS NOT NULL AND is_open <> 0 AND hours.Sunday IS NULL
),
totals AS (
    SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
    FROM review WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
),
scored AS (
    SELECT c.state, c.city, c.postal_code, c.business_id, t.cool_total
    FROM candidates c JOIN totals t ON c.business_id = t.business_id
)
SELECT state, city,
       arg_min(business_id, (-cool_total, business_id)) AS business_id,
       max(cool_total) AS cool_count
FROM scored
GROUP BY state, city
