-- Per state and city, over listing rows with hours: present day entries, the unusable ones
-- (a time cannot be read or there are not exactly two pieces), and their share.
WITH days AS (
    SELECT state, city,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM business WHERE hours IS NOT NULL
),
pieces AS (SELECT *, string_split(regexp_replace(schedule, '-+$', ''), '-') AS p FROM days),
flags AS (
    SELECT state, city, schedule IS NOT NULL AS present,
           schedule IS NOT NULL AND (len(p) <> 2
               OR NOT coalesce(regexp_full_match(p[1], '[0-9]{1,2}:[0-9]{1,2}:*'), false)
               OR NOT coalesce(regexp_full_match(p[2], '[0-9]{1,2}:[0-9]{1,2}:*'), false)) AS bad
    FROM pieces
)
SELECT state, city, count(*) FILTER (WHERE present) AS entries, count(*) FILTER (WHERE bad) AS unusable,
       CASE WHEN count(*) FILTER (WHERE present) > 0
            THEN count(*) FILTER (WHERE bad) / count(*) FILTER (WHERE present) END AS unusable_share
FROM flags
GROUP BY state, city
