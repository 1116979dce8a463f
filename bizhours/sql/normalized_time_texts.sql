-- Each distinct piece of every schedule entry with its zero-padded HH:MM form, or null.
WITH entries AS (
    SELECT unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS entry
    FROM business
),
pieces AS (
    SELECT DISTINCT unnest(string_split(regexp_replace(entry, '-+$', ''), '-')) AS raw
    FROM entries WHERE entry IS NOT NULL
)
SELECT raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{1,2}:[0-9]{1,2}:*')
            THEN lpad(split_part(raw, ':', 1), 2, '0') || ':' || lpad(split_part(raw, ':', 2), 2, '0') END AS hhmm
FROM pieces
