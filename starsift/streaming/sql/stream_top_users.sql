WITH voted AS (
    SELECT *,
           trim(replace(vote, ',', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN coalesce(try_cast(split_part(digits, '.', 1) AS INTEGER), 0)
                ELSE 0 END AS helpful_votes
    FROM raw_reviews
), totals AS (
    SELECT reviewer_id AS user_id, count(asin) AS reviews_count,
           sum(helpful_votes)::BIGINT AS total_helpful_votes,
           round(avg(overall) FILTER (isfinite(overall))::DECIMAL(30, 10), 2)::DOUBLE AS avg_score
    FROM voted
    GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY total_helpful_votes DESC, user_id NULLS LAST)::INTEGER AS place, *
FROM totals
QUALIFY place <= 100
