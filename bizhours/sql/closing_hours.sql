-- Per listing id, the cleaned closing time of each weekday.
WITH listings AS (SELECT DISTINCT business_id, hours FROM business),
days AS (
    SELECT business_id,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings
),
times AS (
    SELECT business_id, day,
           string_split(regexp_replace(schedule, '-+$', ''), '-')[2] AS piece
    FROM days
)
SELECT business_id,
       max(t) FILTER (WHERE day = 'monday') AS monday, max(t) FILTER (WHERE day = 'tuesday') AS tuesday,
       max(t) FILTER (WHERE day = 'wednesday') AS wednesday, max(t) FILTER (WHERE day = 'thursday') AS thursday,
       max(t) FILTER (WHERE day = 'friday') AS friday, max(t) FILTER (WHERE day = 'saturday') AS saturday,
       max(t) FILTER (WHERE day = 'sunday') AS sunday
FROM (
    SELECT business_id, day,
           CASE WHEN regexp_full_match(piece, '[0-9]{1,2}:[0-9]{1,2}:*')
                THEN lpad(split_part(piece, ':', 1), 2, '0') || ':' || lpad(split_part(piece, ':', 2), 2, '0') END AS t
    FROM times
)
GROUP BY business_id
