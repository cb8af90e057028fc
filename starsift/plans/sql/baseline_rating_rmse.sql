WITH ratings AS (
    SELECT user_id, product_id, overall,
           ('0x' || left(md5(review_id || ':1234'), 8))::BIGINT % 10000 >= 8000 AS held_out
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(overall)
), errors AS (
    SELECT overall - avg(overall) FILTER (NOT held_out) OVER () AS by_all,
           overall - avg(overall) FILTER (NOT held_out) OVER (PARTITION BY user_id) AS by_user,
           overall - avg(overall) FILTER (NOT held_out) OVER (PARTITION BY product_id) AS by_product
    FROM ratings
    QUALIFY held_out
)
SELECT 'global_mean' AS predictor, count(by_all) AS scored_rows, sqrt(avg(by_all ^ 2)) AS rmse
FROM errors
UNION ALL
SELECT 'user_mean', count(by_user), sqrt(avg(by_user ^ 2)) FROM errors
UNION ALL
SELECT 'product_mean', count(by_product), sqrt(avg(by_product ^ 2)) FROM errors
