-- Per state, city and postal code, trading listing rows with hours open at 07:30 on each weekday:
-- exactly two pieces, both valid times o and c, o <= 07:30 and (c > 07:30 or c < o).
WITH listings AS (
    SELECT state, city, postal_code, hours FROM business WHERE hours IS NOT NULL AND is_open <> 0
),
days AS (
    SELECT state, city, postal_code,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings
),
pieces AS (SELECT *, string_split(regexp_replace(schedule, '-+$', ''), '-') AS p FROM days),
times AS (
    SELECT *, len(p) = 2 AS two_parts,
           CASE WHEN regexp_full_match(p[1], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[1], ':', 1), 2, '0') || ':' || lpad(split_part(p[1], ':', 2), 2, '0') END AS o,
           CASE WHEN regexp_full_match(p[2], '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(p[2], ':', 1), 2, '0') || ':' || lpad(split_part(p[2], ':', 2), 2, '0') END AS c
    FROM pieces
),
flags AS (
    SELECT *, coalesce(two_parts AND o IS NOT NULL AND c IS NOT NULL AND o <= '07:30' AND (c > '07:30' OR c < o), false) AS open
    FROM times
)
SELECT state, city, postal_code,
       count(*) FILTER (WHERE open AND day = 'monday') AS monday,
       count(*) FILTER (WHERE open AND day = 'tuesday') AS tuesday,
       count(*) FILTER (WHERE open AND day = 'wednesday') AS wednesday,
       count(*) FILTER (WHERE open AND day = 'thursday') AS thursday,
       count(*) FILTER (WHERE open AND day = 'friday') AS friday,
       count(*) FILTER (WHERE open AND day = 'saturday') AS saturday,
       count(*) FILTER (WHERE open AND day = 'sunday') AS sunday
FROM flags
GROUP BY state, city, postal_code
