WITH brands AS (
    SELECT main_cat, brand, count(*) AS sales_volume,
           round(sum(CASE WHEN isfinite(price) THEN price::DECIMAL(24, 9) END), 2) AS revenue
    FROM reviews JOIN products USING (product_id)
    WHERE brand <> ''
    GROUP BY main_cat, brand
)
SELECT main_cat,
       row_number() OVER (category ORDER BY revenue DESC NULLS LAST, brand)::INTEGER AS place,
       brand, sales_volume, revenue::DOUBLE AS estimated_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER category, 0) AS revenue_share
FROM brands
WINDOW category AS (PARTITION BY main_cat)
QUALIFY place <= 5
