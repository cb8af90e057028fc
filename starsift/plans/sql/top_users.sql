WITH totals AS (
    SELECT user_id, count(product_id) AS reviews_count,
           sum(helpful_votes)::BIGINT AS total_helpful_votes,
           round(avg(overall) FILTER (isfinite(overall))::DECIMAL(30, 10), 2)::DOUBLE AS avg_score
    FROM reviews
    GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY total_helpful_votes DESC, user_id NULLS LAST)::INTEGER AS place, *
FROM totals
QUALIFY place <= 100
