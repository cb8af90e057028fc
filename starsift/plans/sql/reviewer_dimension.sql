SELECT DISTINCT reviewer_id AS user_id, reviewer_name
FROM raw_reviews
