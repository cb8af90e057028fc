WITH RECURSIVE edges AS (
    SELECT product_id AS source_id, target_id
    FROM products, unnest(also_buy) AS entries(target_id)
    WHERE target_id IS NOT NULL
), vertices AS (
    SELECT product_id FROM products UNION SELECT target_id FROM edges
), ballots AS (
    SELECT source_id, target_id, 1 AS votes FROM edges
    UNION ALL SELECT target_id, source_id, 1 FROM edges
    UNION ALL SELECT product_id, product_id, 0 FROM vertices
), labels(iteration, product_id, community_id) AS (
    SELECT 0, product_id, product_id FROM vertices
    UNION ALL
    SELECT iteration + 1, target_id, community_id
    FROM labels JOIN ballots ON source_id = product_id
    WHERE iteration < 5
    GROUP BY iteration, target_id, community_id
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY sum(votes) DESC, community_id) = 1
)
SELECT community_id, count(DISTINCT product_id) AS product_count, count(overall) AS review_count,
       avg(overall) AS avg_rating, avg((overall < 3)::INTEGER) AS negative_ratio
FROM labels LEFT JOIN (SELECT * FROM reviews WHERE isfinite(overall)) USING (product_id)
WHERE iteration = 5 AND product_id IN (SELECT product_id FROM products)
GROUP BY community_id
