-- One count per data-quality check over listing and review rows, repeats counted.
WITH listings AS (SELECT business_id, is_open, hours FROM business),
days AS (
    SELECT unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS schedule
    FROM listings WHERE hours IS NOT NULL
),
pieces AS (SELECT schedule, string_split(regexp_replace(schedule, '-+$', ''), '-') AS p FROM days),
unusable AS (
    SELECT count(*) AS n FROM pieces
    WHERE schedule IS NOT NULL
      AND (len(p) <> 2
           OR NOT coalesce(regexp_full_match(p[1], '[0-9]{1,2}:[0-9]{1,2}:*'), false)
           OR NOT coalesce(regexp_full_match(p[2], '[0-9]{1,2}:[0-9]{1,2}:*'), false))
),
checks AS (
    SELECT 'business_rows' AS "check", (SELECT count(*) FROM business) AS count
    UNION ALL SELECT 'repeated_business_rows', (SELECT count(*) - count(DISTINCT business_id) FROM business)
    UNION ALL SELECT 'null_hours', (SELECT count(*) FROM business WHERE hours IS NULL)
    UNION ALL SELECT 'empty_week', (SELECT count(*) FROM business WHERE hours IS NOT NULL
        AND coalesce(hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                     hours.Friday, hours.Saturday, hours.Sunday) IS NULL)
    UNION ALL SELECT 'null_is_open', (SELECT count(*) FROM business WHERE is_open IS NULL)
    UNION ALL SELECT 'shut_down', (SELECT count(*) FROM business WHERE is_open = 0)
    UNION ALL SELECT 'unusable_day_entries', (SELECT n FROM unusable)
    UNION ALL SELECT 'review_rows', (SELECT count(*) FROM review)
    UNION ALL SELECT 'repeated_review_rows', (SELECT count(*) - count(DISTINCT review_id) FROM review)
    UNION ALL SELECT 'null_review_business', (SELECT count(*) FROM review WHERE business_id IS NULL)
    UNION ALL SELECT 'null_cool', (SELECT count(*) FROM review WHERE cool IS NULL)
    UNION ALL SELECT 'negative_cool', (SELECT count(*) FROM review WHERE cool < 0)
    UNION ALL SELECT 'orphan_reviews', (SELECT count(*) FROM review WHERE business_id IS NOT NULL
        AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL))
)
SELECT "check", CAST(count AS BIGINT) AS count FROM checks
