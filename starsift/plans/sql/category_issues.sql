WITH categories AS (
    SELECT main_cat, count(*) AS total_reviews,
           round(avg(overall)::DECIMAL(30, 10), 2)::DOUBLE AS avg_rating,
           round(avg((overall < 3)::INTEGER)::DECIMAL(30, 10), 4)::DOUBLE AS negative_ratio
    FROM reviews JOIN products USING (product_id)
    WHERE isfinite(overall)
    GROUP BY main_cat
)
SELECT row_number() OVER (ORDER BY negative_ratio DESC, main_cat NULLS LAST)::INTEGER AS place, *
FROM categories
WHERE total_reviews > 100
