-- Postal codes whose Sunday-closed winner shares the top score with another candidate:
-- the score, how many share it and the winner (smallest business id among them).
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
    SELECT c.state, c.city, c.postal_code, c.business_id, t.cool_total,
           max(t.cool_total) OVER (PARTITION BY c.state, c.city, c.postal_code) AS top
    FROM candidates c JOIN totals t ON c.business_id = t.business_id
)
SELECT state, city, postal_code, max(cool_total) AS cool_count, count(*) AS tied, min(business_id) AS winner
FROM scored
WHERE cool_total = top
GROUP BY state, city, postal_code
HAVING count(*) >= 2
