-- For every weekday, per postal code, the coolest trading listing with hours and no entry that
-- day; ties go to the smallest business id.
WITH listings AS (
    SELECT DISTINCT business_id, state, city, postal_code, hours
    FROM business WHERE hours IS NOT NULL AND is_open <> 0
),
closed AS (
    SELECT business_id, state, city, postal_code,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings
),
totals AS (
    SELECT business_id, CAST(sum(cool) AS BIGINT) AS cool_total
    FROM review WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
),
scored AS (
    SELECT c.state, c.city, c.postal_code, c.day, c.business_id, t.cool_total
    FROM closed c JOIN totals t ON c.business_id = t.business_id
    WHERE c.schedule IS NULL
)
SELECT state, city, postal_code, day,
       arg_min(business_id, (-cool_total, business_id)) AS business_id,
       max(cool_total) AS cool_count
FROM scored
GROUP BY state, city, postal_code, day
