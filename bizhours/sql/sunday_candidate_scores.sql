-- Sunday-closed trading listings with hours, with their positive cool vote totals.
WITH candidates AS (
    SELECT DISTINCT business_id, state, city, postal_code
    FROM business
    WHERE hours IS NOT NULL AND is_open <> 0 AND hours.Sunday IS NULL
),
totals AS (
    SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
    FROM review WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
)
SELECT c.state, c.city, c.postal_code, c.business_id, t.cool_total AS cool_count
FROM candidates c JOIN totals t ON c.business_id = t.business_id
