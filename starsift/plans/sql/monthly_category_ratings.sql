SELECT main_cat, date_trunc('month', review_date)::DATE AS review_month, count(*) AS total_reviews,
       avg(overall) AS avg_rating, avg((overall < 3)::INTEGER) AS negative_ratio
FROM reviews JOIN products USING (product_id)
WHERE review_date IS NOT NULL AND isfinite(overall)
GROUP BY main_cat, review_month
