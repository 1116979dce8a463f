-- Broken listing lines with the reason: not one JSON object ('not_json'), or an object whose
-- business_id is missing, null or not a string ('no_id').
WITH lines AS (
    SELECT value, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM business_lines
),
checked AS (
    SELECT value, t, CASE WHEN left(t, 1) = '{' AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object FROM lines
),
ids AS (
    SELECT value, is_object,
           CASE WHEN is_object
                THEN json_type(t, '$."' || list_filter(json_keys(t), lambda k: lower(k) = 'business_id')[-1] || '"') END AS id_type
    FROM checked
)
SELECT value AS line, CASE WHEN NOT is_object THEN 'not_json' ELSE 'no_id' END AS reason
FROM ids
WHERE NOT is_object OR id_type IS DISTINCT FROM 'VARCHAR'
