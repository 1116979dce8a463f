WITH places AS (
    SELECT DISTINCT business_id, latitude AS lat, longitude AS lon, hours.Sunday IS NULL AS closed, kind
    FROM business, unnest(string_split(categories, ', ')) AS k(kind)
    WHERE hours IS NOT NULL AND is_open <> 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND kind <> ''
),
pairs AS (
    SELECT DISTINCT c.business_id, o.business_id AS nearest_id,
        2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(o.lat - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - c.lon) / 2), 2)))) AS distance_km
    FROM places c JOIN places o USING (kind)
    WHERE c.closed AND NOT o.closed
)
SELECT business_id, nearest_id, distance_km
FROM pairs
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY distance_km, nearest_id) = 1
