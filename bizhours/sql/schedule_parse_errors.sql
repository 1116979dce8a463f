-- Listing days whose non-null entry is unusable: a time cannot be read or there are not two pieces.
WITH listings AS (SELECT DISTINCT business_id, hours FROM business),
days AS (
    SELECT business_id,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings
),
pieces AS (SELECT *, string_split(regexp_replace(schedule, '-+$', ''), '-') AS p FROM days),
times AS (
    SELECT business_id, day, schedule,
           CASE WHEN regexp_full_match(p[1], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[1], ':', 1), 2, '0') || ':' || lpad(split_part(p[1], ':', 2), 2, '0') END AS opening,
           CASE WHEN regexp_full_match(p[2], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[2], ':', 1), 2, '0') || ':' || lpad(split_part(p[2], ':', 2), 2, '0') END AS closing,
           len(p) = 2 AS two_parts
    FROM pieces
)
SELECT business_id, day, schedule, opening, closing, two_parts
FROM times
WHERE schedule IS NOT NULL AND (opening IS NULL OR closing IS NULL OR NOT two_parts)
