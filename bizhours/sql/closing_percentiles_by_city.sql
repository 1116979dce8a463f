-- Nearest-rank median and 95th percentile closing time per state, city and weekday,
-- over trading listings with hours: the value at rank ceil(p * n), p * n in double precision.
WITH listings AS (
    SELECT state, city, hours FROM business WHERE hours IS NOT NULL AND is_open <> 0
),
days AS (
    SELECT state, city,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings
),
pieces AS (SELECT *, string_split(regexp_replace(schedule, '-+$', ''), '-')[2] AS piece FROM days),
times AS (
    SELECT *, CASE WHEN regexp_full_match(piece, '[0-9]{1,2}:[0-9]{1,2}:*')
                   THEN lpad(split_part(piece, ':', 1), 2, '0') || ':' || lpad(split_part(piece, ':', 2), 2, '0') END AS t
    FROM pieces
),
per_group AS (
    SELECT state, city,
           list_sort(list(t) FILTER (WHERE day = 'monday' AND t IS NOT NULL)) AS mo,
           list_sort(list(t) FILTER (WHERE day = 'tuesday' AND t IS NOT NULL)) AS tu,
           list_sort(list(t) FILTER (WHERE day = 'wednesday' AND t IS NOT NULL)) AS we,
           list_sort(list(t) FILTER (WHERE day = 'thursday' AND t IS NOT NULL)) AS th,
           list_sort(list(t) FILTER (WHERE day = 'friday' AND t IS NOT NULL)) AS fr,
           list_sort(list(t) FILTER (WHERE day = 'saturday' AND t IS NOT NULL)) AS sa,
           list_sort(list(t) FILTER (WHERE day = 'sunday' AND t IS NOT NULL)) AS su
    FROM times
    GROUP BY state, city
),
fractions AS (SELECT unnest([0.5::DOUBLE, 0.95::DOUBLE]) AS p)
SELECT state, city, p,
       mo[CAST(ceil(p * len(mo)) AS BIGINT)] AS monday,
       tu[CAST(ceil(p * len(tu)) AS BIGINT)] AS tuesday,
       we[CAST(ceil(p * len(we)) AS BIGINT)] AS wednesday,
       th[CAST(ceil(p * len(th)) AS BIGINT)] AS thursday,
       fr[CAST(ceil(p * len(fr)) AS BIGINT)] AS friday,
       sa[CAST(ceil(p * len(sa)) AS BIGINT)] AS saturday,
       su[CAST(ceil(p * len(su)) AS BIGINT)] AS sunday
FROM per_group, fractions
