-- Per reviewer, the review with the most useful votes; ties to the smallest review id.
SELECT user_id, arg_min(review_id, (-useful, review_id)) AS review_id, max(useful) AS useful
FROM review
WHERE user_id IS NOT NULL AND useful IS NOT NULL AND review_id IS NOT NULL
GROUP BY user_id
