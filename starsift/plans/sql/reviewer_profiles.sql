SELECT user_id,
       coalesce((SELECT list(reviewer_name ORDER BY reviewer_name)
                 FROM reviewers
                 WHERE reviewers.user_id = reviews.user_id AND reviewer_name IS NOT NULL),
                []) AS names,
       count(product_id) AS reviews_count,
       count(DISTINCT product_id) AS product_count,
       sum(helpful_votes)::BIGINT AS total_helpful_votes,
       avg(overall) FILTER (isfinite(overall)) AS avg_score,
       min(review_date) AS first_review,
       max(review_date) AS last_review
FROM reviews
WHERE user_id IS NOT NULL
GROUP BY user_id
