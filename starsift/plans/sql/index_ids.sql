WITH ratings AS (
    SELECT * FROM reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(overall)
), ids AS (
    SELECT 'user' AS id_kind, user_id AS entity_id, count(*) AS rating_count
    FROM ratings GROUP BY user_id
    UNION ALL
    SELECT 'product', product_id, count(*) FROM ratings GROUP BY product_id
)
SELECT *,
       row_number() OVER (PARTITION BY id_kind ORDER BY rating_count DESC, entity_id) - 1 AS id_index
FROM ids
