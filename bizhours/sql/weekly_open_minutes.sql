-- Per listing id with hours: minutes of each weekday during which it is open under the open-at
-- rule (every minute t of 00:00-23:59 with opening <= t and (closing > t or closing < opening)),
-- and their sum over the week. Counts the minutes one by one.
WITH listings AS (SELECT DISTINCT business_id, hours FROM business WHERE hours IS NOT NULL),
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
),
minutes AS (
    SELECT lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') AS t
    FROM range(1440) r(m)
),
per_day AS (
    SELECT business_id, day,
           count(*) FILTER (WHERE two_parts AND o IS NOT NULL AND c IS NOT NULL AND o <= t AND (c > t OR c < o)) AS open
    FROM times, minutes
    GROUP BY business_id, day
)
SELECT business_id,
       CAST(max(open) FILTER (WHERE day = 'monday') AS INTEGER) AS monday,
       CAST(max(open) FILTER (WHERE day = 'tuesday') AS INTEGER) AS tuesday,
       CAST(max(open) FILTER (WHERE day = 'wednesday') AS INTEGER) AS wednesday,
       CAST(max(open) FILTER (WHERE day = 'thursday') AS INTEGER) AS thursday,
       CAST(max(open) FILTER (WHERE day = 'friday') AS INTEGER) AS friday,
       CAST(max(open) FILTER (WHERE day = 'saturday') AS INTEGER) AS saturday,
       CAST(max(open) FILTER (WHERE day = 'sunday') AS INTEGER) AS sunday,
       CAST(sum(open) AS INTEGER) AS week
FROM per_day
GROUP BY business_id
