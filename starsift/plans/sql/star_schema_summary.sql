SELECT 'reviews' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(helpful_votes), 0)::DOUBLE AS total
FROM reviews
UNION ALL
SELECT 'products', count(*), NULL, count(DISTINCT product_id),
       coalesce(sum(CASE WHEN isfinite(price) THEN price::DECIMAL(24, 9) END), 0)::DOUBLE
FROM products
UNION ALL
SELECT 'users', count(*), count(DISTINCT user_id), NULL, NULL
FROM reviewers
