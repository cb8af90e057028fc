WITH suggestions AS (
    SELECT user_id, product_id AS liked_id, unnest(also_buy) AS companion_id
    FROM reviews JOIN products USING (product_id)
    WHERE user_id IS NOT NULL AND isfinite(overall) AND overall > 3
), candidates AS (
    SELECT user_id, companion_id AS product_id, count(DISTINCT liked_id) AS support
    FROM suggestions
    WHERE companion_id IS NOT NULL
    GROUP BY user_id, companion_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY support DESC, product_id)::INTEGER AS place,
       product_id, support
FROM candidates ANTI JOIN reviews USING (user_id, product_id)
QUALIFY place <= 5
