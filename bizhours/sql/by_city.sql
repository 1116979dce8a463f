-- Trading listing rows with hours per state and city.
SELECT state, city, count(*) AS businesses
FROM business WHERE hours IS NOT NULL AND is_open <> 0
GROUP BY state, city
