WITH listings AS (
    SELECT product_id, brand,
           CASE WHEN isfinite(price) THEN price::DECIMAL(24, 9) END AS price,
           listing_id = min(listing_id) OVER (PARTITION BY product_id) AS is_first
    FROM products
)
SELECT brand,
       count(*) FILTER (is_first) AS sales_volume,
       round(sum(price) FILTER (is_first), 2)::DOUBLE AS estimated_revenue,
       count(*) AS raw_volume,
       round(sum(price), 2)::DOUBLE AS raw_revenue
FROM reviews JOIN listings USING (product_id)
WHERE brand <> ''
GROUP BY brand
