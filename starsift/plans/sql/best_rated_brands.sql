WITH brands AS (
    SELECT brand, count(*) AS review_count,
           round(avg(overall)::DECIMAL(30, 10), 2)::DOUBLE AS rating,
           round(avg(100 * (overall > 3)::INTEGER)::DECIMAL(30, 10), 1)::DOUBLE AS positive_percent
    FROM reviews JOIN products USING (product_id)
    WHERE isfinite(overall) AND brand <> ''
    GROUP BY brand
)
SELECT row_number() OVER (ORDER BY rating DESC, brand)::INTEGER AS place, *
FROM brands
WHERE review_count > 20
QUALIFY place <= 5
