-- Per listing id and weekday, whether it is open at 21:00.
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
    SELECT business_id, day, len(p) = 2 AS two_parts,
           CASE WHEN regexp_full_match(p[1], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[1], ':', 1), 2, '0') || ':' || lpad(split_part(p[1], ':', 2), 2, '0') END AS o,
           CASE WHEN regexp_full_match(p[2], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[2], ':', 1), 2, '0') || ':' || lpad(split_part(p[2], ':', 2), 2, '0') END AS c
    FROM pieces
)
SELECT business_id, day,
       coalesce(two_parts AND o IS NOT NULL AND c IS NOT NULL AND o <= '21:00' AND (c > '21:00' OR c < o), false) AS open
FROM times
