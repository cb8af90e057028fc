WITH edges AS (
    SELECT product_id AS source_id, target_id
    FROM products, unnest(also_buy) AS entries(target_id)
    WHERE target_id IS NOT NULL
), vertices AS (
    SELECT product_id FROM products UNION SELECT target_id FROM edges
), first_listings AS (
    SELECT * FROM products
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id)
)
SELECT product_id, listing_id IS NOT NULL AS in_catalog,
       CASE WHEN in_catalog THEN coalesce(title, 'No Title') END AS title,
       (SELECT count(*) FROM edges WHERE source_id = product_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE target_id = product_id) AS in_degree
FROM vertices LEFT JOIN first_listings USING (product_id)
