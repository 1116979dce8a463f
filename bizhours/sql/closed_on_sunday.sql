-- Trading listing rows with hours and no Sunday entry.
SELECT business_id, state, city, postal_code
FROM business
WHERE hours IS NOT NULL AND is_open <> 0 AND hours.Sunday IS NULL
