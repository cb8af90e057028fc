WITH mentioned AS (
    SELECT asin AS product_id, unnest(regexp_extract_all(similar_item, 'B0[0-9A-Z]{8}')) AS similar_id
    FROM raw_products
    WHERE asin IS NOT NULL
)
SELECT product_id, similar_id, count(*) AS mentions,
       EXISTS (SELECT 1 FROM raw_products WHERE asin = similar_id) AS in_catalog
FROM mentioned
GROUP BY product_id, similar_id
