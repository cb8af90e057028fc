SELECT main_cat, count(*) AS total_reviews,
       round(avg(overall)::DECIMAL(30, 10), 2)::DOUBLE AS avg_rating,
       round(avg((overall < 3)::INTEGER)::DECIMAL(30, 10), 4)::DOUBLE AS negative_ratio,
       count(*) > 100 AS significant
FROM raw_reviews JOIN products ON asin = product_id
WHERE isfinite(overall)
GROUP BY main_cat
