-- Valid review lines bound to review id, business id and cool votes. A line is valid when,
-- without surrounding blanks, it is one JSON object whose review_id is a JSON string; member
-- names match ignoring case and a value of the wrong JSON type reads as null. (DuckDB's JSON
-- reader also accepts NaN and trailing commas, which Spark's does not; the stored lines hold
-- neither.)
WITH lines AS (
    SELECT trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM review_lines
),
objects AS (
    SELECT t, json_keys(t) AS ks FROM lines
    WHERE CASE WHEN left(t, 1) = '{' AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
),
paths AS (
    SELECT t,
           '$."' || list_filter(ks, lambda k: lower(k) = 'review_id')[-1] || '"' AS p_id,
           '$."' || list_filter(ks, lambda k: lower(k) = 'business_id')[-1] || '"' AS p_business,
           '$."' || list_filter(ks, lambda k: lower(k) = 'cool')[-1] || '"' AS p_cool
    FROM objects
)
SELECT json_extract_string(t, p_id) AS review_id,
       CASE WHEN json_type(t, p_business) = 'VARCHAR' THEN json_extract_string(t, p_business) END AS business_id,
       CASE WHEN json_type(t, p_cool) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_cool) AS BIGINT) END AS cool
FROM paths
WHERE json_type(t, p_id) = 'VARCHAR'
