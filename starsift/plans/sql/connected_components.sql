WITH RECURSIVE edges AS (
    SELECT product_id AS source_id, target_id
    FROM products, unnest(also_buy) AS entries(target_id)
    WHERE target_id IS NOT NULL
), vertices AS (
    SELECT product_id FROM products UNION SELECT target_id FROM edges
), both_ways AS (
    SELECT source_id, target_id FROM edges UNION ALL SELECT target_id, source_id FROM edges
), smallest(product_id, component_id) USING KEY (product_id) AS (
    SELECT product_id, product_id FROM vertices
    UNION ALL
    SELECT target_id, min(changed.component_id)
    FROM smallest AS changed
    JOIN both_ways ON source_id = changed.product_id
    JOIN recurring.smallest AS known ON known.product_id = target_id
    WHERE changed.component_id < known.component_id
    GROUP BY target_id
)
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM smallest
