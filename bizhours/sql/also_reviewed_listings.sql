WITH trading AS (SELECT DISTINCT business_id FROM business WHERE hours IS NOT NULL AND is_open <> 0),
seen AS (SELECT DISTINCT user_id, business_id FROM review JOIN trading USING (business_id) WHERE user_id IS NOT NULL),
shared AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared_reviewers
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL
)
SELECT business_id, CAST(row_number() OVER best AS INTEGER) AS rank, other_id, shared_reviewers
FROM shared
WINDOW best AS (PARTITION BY business_id ORDER BY shared_reviewers DESC, other_id)
QUALIFY rank <= 10
