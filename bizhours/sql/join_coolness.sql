-- Trading listings with hours (one per id) joined to their positive cool vote totals.
WITH listings AS (
    SELECT DISTINCT business_id, state, city, postal_code
    FROM business WHERE hours IS NOT NULL AND is_open <> 0
),
totals AS (
    SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
    FROM review WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
)
SELECT l.business_id, l.state, l.city, l.postal_code, t.cool_total
FROM listings l JOIN totals t ON l.business_id = t.business_id
