-- Valid listing lines whose hours is a JSON object, bound to id, trading flag, keys and the
-- seven raw day entries. A line is valid when, without surrounding blanks, it is one JSON
-- object whose business_id is a JSON string; member names (also the day names) match ignoring
-- case and a value of the wrong JSON type reads as null.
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
    SELECT *, json_keys(t, p_hours) AS day_keys FROM paths
    WHERE json_type(t, p_id) = 'VARCHAR' AND json_type(t, p_hours) = 'OBJECT'
),
days AS (
    SELECT *,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'monday')[-1] || '"' AS p_mo,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'tuesday')[-1] || '"' AS p_tu,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'wednesday')[-1] || '"' AS p_we,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'thursday')[-1] || '"' AS p_th,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'friday')[-1] || '"' AS p_fr,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'saturday')[-1] || '"' AS p_sa,
           p_hours || '."' || list_filter(day_keys, lambda k: lower(k) = 'sunday')[-1] || '"' AS p_su
    FROM listings
)
SELECT json_extract_string(t, p_id) AS business_id,
       CASE WHEN json_type(t, p_open) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_open) AS BIGINT) <> 0 END AS is_open,
       CASE WHEN json_type(t, p_state) = 'VARCHAR' THEN json_extract_string(t, p_state) END AS state,
       CASE WHEN json_type(t, p_city) = 'VARCHAR' THEN json_extract_string(t, p_city) END AS city,
       CASE WHEN json_type(t, p_postal) = 'VARCHAR' THEN json_extract_string(t, p_postal) END AS postal_code,
       CASE WHEN json_type(t, p_mo) = 'VARCHAR' THEN json_extract_string(t, p_mo) END AS monday,
       CASE WHEN json_type(t, p_tu) = 'VARCHAR' THEN json_extract_string(t, p_tu) END AS tuesday,
       CASE WHEN json_type(t, p_we) = 'VARCHAR' THEN json_extract_string(t, p_we) END AS wednesday,
       CASE WHEN json_type(t, p_th) = 'VARCHAR' THEN json_extract_string(t, p_th) END AS thursday,
       CASE WHEN json_type(t, p_fr) = 'VARCHAR' THEN json_extract_string(t, p_fr) END AS friday,
       CASE WHEN json_type(t, p_sa) = 'VARCHAR' THEN json_extract_string(t, p_sa) END AS saturday,
       CASE WHEN json_type(t, p_su) = 'VARCHAR' THEN json_extract_string(t, p_su) END AS sunday
FROM days
