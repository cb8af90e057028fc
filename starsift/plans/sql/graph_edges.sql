SELECT listing_id, product_id AS source_id, target_id
FROM products, unnest(also_buy) AS entries(target_id)
WHERE target_id IS NOT NULL
