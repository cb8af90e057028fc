SELECT asin AS product_id,
       DATE '1970-01-01' + floor(unix_review_time / 86400)::INTEGER AS review_date,
       count(*) AS review_count,
       count(*) FILTER (overall < 3) AS negative_count,
       avg(overall) AS avg_rating
FROM raw_reviews
WHERE asin IS NOT NULL AND isfinite(overall)
  AND unix_review_time BETWEEN -62135596800 AND 253402300799
GROUP BY product_id, review_date
