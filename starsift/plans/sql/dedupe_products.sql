WITH first_listings AS (
    SELECT * FROM products
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id)
), repeats AS (
    SELECT product_id, count(*) AS copies,
           count(DISTINCT (title, brand, main_cat, price)) > 1 AS conflicting
    FROM products
    GROUP BY product_id
)
SELECT product_id, listing_id, title, brand, main_cat, price, copies, conflicting
FROM first_listings JOIN repeats USING (product_id)
