-- Rows each of the six batch outputs holds when the job reads the listing and review lines:
-- one per postal code in each percentile output, one per city in the open counts, and one per
-- postal code with a scored Sunday-closed candidate in the winners. Listings are the valid lines
-- with a JSON-object hours that are trading; reviews are the valid review lines.
WITH lines AS (
    SELECT trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM business_lines
),
objects AS (
    SELECT t, json_keys(t) AS ks FROM lines
    WHERE CASE WHEN left(t, 1) = '{' AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
paths AS (
    SELECT t,
           '$."' || list_filter(ks, lambda k: lower(k) = 'business_id')[-1] || '"' AS p_id,
           '$."' || list_filter(ks, lambda k: lower(k) = 'is_open')[-1] || '"' AS p_open,
           '$."' || list_filter(ks, lambda k: lower(k) = 'state')[-1] || '"' AS p_state,
           '$."' || list_filter(ks, lambda k: lower(k) = 'city')[-1] || '"' AS p_city,
           '$."' || list_filter(ks, lambda k: lower(k) = 'postal_code')[-1] || '"' AS p_postal,
           '$."' || list_filter(ks, lambda k: lower(k) = 'hours')[-1] || '"' AS p_hours
    FROM objects
),
listings AS (
    SELECT json_extract_string(t, p_id) AS business_id,
           CASE WHEN json_type(t, p_state) = 'VARCHAR' THEN json_extract_string(t, p_state) END AS state,
           CASE WHEN json_type(t, p_city) = 'VARCHAR' THEN json_extract_string(t, p_city) END AS city,
           CASE WHEN json_type(t, p_postal) = 'VARCHAR' THEN json_extract_string(t, p_postal) END AS postal_code,
           list_filter(json_keys(t, p_hours), lambda k: lower(k) = 'sunday')[-1] AS sunday_key,
           t, p_hours
    FROM paths
    WHERE json_type(t, p_id) = 'VARCHAR' AND json_type(t, p_hours) = 'OBJECT'
      AND json_type(t, p_open) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(t, p_open) AS BIGINT) <> 0
),
candidates AS (
    SELECT DISTINCT business_id, state, city, postal_code FROM listings
    WHERE coalesce(json_type(t, p_hours || '."' || sunday_key || '"'), 'NULL') <> 'VARCHAR'
),
review_objects AS (
    SELECT t, json_keys(t) AS ks
    FROM (SELECT trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM review_lines)
    WHERE CASE WHEN left(t, 1) = '{' AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
review_paths AS (
    SELECT t,
           '$."' || list_filter(ks, lambda k: lower(k) = 'review_id')[-1] || '"' AS p_id,
           '$."' || list_filter(ks, lambda k: lower(k) = 'business_id')[-1] || '"' AS p_business,
           '$."' || list_filter(ks, lambda k: lower(k) = 'cool')[-1] || '"' AS p_cool
    FROM review_objects
),
reviews AS (
    SELECT CASE WHEN json_type(t, p_business) = 'VARCHAR' THEN json_extract_string(t, p_business) END AS business_id,
           CASE WHEN json_type(t, p_cool) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_cool) AS BIGINT) END AS cool
    FROM review_paths
    WHERE json_type(t, p_id) = 'VARCHAR'
),
totals AS (
    SELECT business_id FROM reviews WHERE cool > 0 AND business_id IS NOT NULL GROUP BY business_id
),
postal AS (SELECT count(*) AS n FROM (SELECT DISTINCT state, city, postal_code FROM listings)),
cities AS (SELECT count(*) AS n FROM (SELECT DISTINCT state, city FROM listings)),
winners AS (
    SELECT count(*) AS n FROM (
        SELECT DISTINCT c.state, c.city, c.postal_code
        FROM candidates c JOIN totals t ON c.business_id = t.business_id
    )
)
SELECT 'opening-0.5' AS output, (SELECT n FROM postal) AS rows
UNION ALL SELECT 'opening-0.95', (SELECT n FROM postal)
UNION ALL SELECT 'closing-0.5', (SELECT n FROM postal)
UNION ALL SELECT 'closing-0.95', (SELECT n FROM postal)
UNION ALL SELECT 'openpast-2100', (SELECT n FROM cities)
UNION ALL SELECT 'coolestBusinessNotOpenOnSunday', (SELECT n FROM winners)
