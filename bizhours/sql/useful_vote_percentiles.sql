-- Nearest-rank percentiles of useful votes per reviewed business at six fractions.
WITH per_business AS (
    SELECT business_id, list_sort(list(useful)) AS v
    FROM review
    WHERE business_id IS NOT NULL AND useful IS NOT NULL
    GROUP BY business_id
),
fractions AS (SELECT unnest([0.05::DOUBLE, 0.07::DOUBLE, 0.3::DOUBLE, 0.5::DOUBLE, 0.95::DOUBLE, 1.0::DOUBLE]) AS p)
SELECT business_id, p, v[CAST(ceil(p * len(v)) AS BIGINT)] AS value
FROM per_business, fractions
