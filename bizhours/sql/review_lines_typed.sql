-- Every field of the valid review lines, typed; text with its escapes decoded. Validity and
-- binding as for reading reviews: one JSON object whose review_id is a JSON string, member
-- names matched ignoring case, wrongly typed values null.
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
           '$."' || list_filter(ks, lambda k: lower(k) = 'user_id')[-1] || '"' AS p_user,
           '$."' || list_filter(ks, lambda k: lower(k) = 'business_id')[-1] || '"' AS p_business,
           '$."' || list_filter(ks, lambda k: lower(k) = 'stars')[-1] || '"' AS p_stars,
           '$."' || list_filter(ks, lambda k: lower(k) = 'useful')[-1] || '"' AS p_useful,
           '$."' || list_filter(ks, lambda k: lower(k) = 'funny')[-1] || '"' AS p_funny,
           '$."' || list_filter(ks, lambda k: lower(k) = 'cool')[-1] || '"' AS p_cool,
           '$."' || list_filter(ks, lambda k: lower(k) = 'text')[-1] || '"' AS p_text,
           '$."' || list_filter(ks, lambda k: lower(k) = 'date')[-1] || '"' AS p_date
    FROM objects
)
SELECT json_extract_string(t, p_id) AS review_id,
       CASE WHEN json_type(t, p_user) = 'VARCHAR' THEN json_extract_string(t, p_user) END AS user_id,
       CASE WHEN json_type(t, p_business) = 'VARCHAR' THEN json_extract_string(t, p_business) END AS business_id,
       CASE WHEN json_type(t, p_stars) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, p_stars) AS DOUBLE) END AS stars,
       CASE WHEN json_type(t, p_useful) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_useful) AS BIGINT) END AS useful,
       CASE WHEN json_type(t, p_funny) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_funny) AS BIGINT) END AS funny,
       CASE WHEN json_type(t, p_cool) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, p_cool) AS BIGINT) END AS cool,
       CASE WHEN json_type(t, p_text) = 'VARCHAR' THEN json_extract_string(t, p_text) END AS text,
       CASE WHEN json_type(t, p_date) = 'VARCHAR' THEN json_extract_string(t, p_date) END AS date
FROM paths
WHERE json_type(t, p_id) = 'VARCHAR'
