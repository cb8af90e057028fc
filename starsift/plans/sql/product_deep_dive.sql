WITH first_listings AS (
    SELECT * FROM products
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id)
), used AS (
    SELECT * FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall) AND length(review_text) > 5
), bestsellers AS (
    SELECT product_id, count(*) AS review_count
    FROM used
    GROUP BY product_id
    ORDER BY review_count DESC, product_id
    LIMIT 3
), words AS (
    SELECT product_id, overall > 3 AS positive,
           unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word
    FROM used SEMI JOIN bestsellers USING (product_id)
), pools AS (
    SELECT product_id, positive, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY product_id, positive ORDER BY count(*) DESC, word) AS place
    FROM words
    WHERE length(word) > 3
      AND word NOT IN (SELECT word FROM stop_words WHERE list_name IN ('english', 'deep_dive'))
    GROUP BY product_id, positive, word
    QUALIFY place <= 50
), one_sided AS (
    SELECT * FROM pools QUALIFY count(*) OVER (PARTITION BY product_id, word) = 1
), lists AS (
    SELECT product_id,
           (list(word ORDER BY place) FILTER (positive))[:8] AS pros,
           (list(word ORDER BY place) FILTER (NOT positive))[:8] AS cons
    FROM one_sided
    GROUP BY product_id
)
SELECT product_id, left(coalesce(title, 'Unknown Product'), 60) AS title, review_count,
       coalesce(array_to_string(pros, ', '), '') AS pros,
       coalesce(array_to_string(cons, ', '), 'None') AS cons
FROM bestsellers LEFT JOIN lists USING (product_id) LEFT JOIN first_listings USING (product_id)
