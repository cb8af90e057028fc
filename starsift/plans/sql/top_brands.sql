WITH sales AS (
    SELECT brand, main_cat,
           CASE WHEN isfinite(price) THEN price::DECIMAL(24, 9) END AS price,
           CASE WHEN isfinite(overall) THEN overall END AS stars
    FROM reviews JOIN products USING (product_id)
), brands AS (
    SELECT brand, count(*) AS sales_volume,
           round(avg(price)::DECIMAL(30, 10), 2)::DOUBLE AS avg_price,
           round(sum(price), 2)::DOUBLE AS estimated_revenue,
           round(avg(stars)::DECIMAL(30, 10), 2)::DOUBLE AS avg_rating
    FROM sales
    WHERE brand <> ''
    GROUP BY brand
)
SELECT row_number() OVER (ORDER BY estimated_revenue DESC NULLS LAST, brand)::INTEGER AS place, *
FROM brands
QUALIFY place <= 50
