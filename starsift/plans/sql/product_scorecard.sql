WITH first_listings AS (
    SELECT * FROM products
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id)
), figures AS (
    SELECT product_id, count(*) AS review_count,
           avg(overall) FILTER (isfinite(overall)) AS avg_rating,
           avg((overall < 3)::INTEGER) FILTER (isfinite(overall)) AS negative_ratio,
           sum(helpful_votes)::BIGINT AS helpful_votes
    FROM reviews
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY review_count DESC, product_id) AS place, product_id,
       coalesce(title, 'Unknown Product') AS title,
       review_count, avg_rating, negative_ratio, helpful_votes
FROM figures LEFT JOIN first_listings USING (product_id)
