-- Trading listing rows with hours per state, city and postal code.
SELECT state, city, postal_code, count(*) AS businesses
FROM business WHERE hours IS NOT NULL AND is_open <> 0
GROUP BY state, city, postal_code
