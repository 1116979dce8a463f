-- Per postal code, the three coolest Sunday-closed trading listings with hours, ranked by
-- score descending then business id ascending.
WITH candidates AS (
    SELECT DISTINCT business_id, state, city, postal_code
    FROM business
    WHERE hours IS NOT NULL AND is_open <> 0 AND hours.Sunday IS NULL
),
totals AS (
    SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
    FROM review WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
),
ranked AS (
    SELECT c.state, c.city, c.postal_code, c.business_id, t.cool_total AS cool_count,
           row_number() OVER (PARTITION BY c.state, c.city, c.postal_code
                              ORDER BY t.cool_total DESC, c.business_id ASC) AS rank
    FROM candidates c JOIN totals t ON c.business_id = t.business_id
)
SELECT state, city, postal_code, CAST(rank AS INTEGER) AS rank, business_id, cool_count
FROM ranked WHERE rank <= 3
