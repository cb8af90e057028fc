WITH used AS (
    SELECT brand, overall, review_text
    FROM reviews JOIN (SELECT DISTINCT product_id, brand FROM products) USING (product_id)
    WHERE brand <> '' AND isfinite(overall) AND length(review_text) > 5
), brands AS (
    SELECT brand, count(*) AS review_count FROM used GROUP BY brand
), words AS (
    SELECT brand, overall > 3 AS positive,
           unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word
    FROM used
), pools AS (
    SELECT brand, positive, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY brand, positive ORDER BY count(*) DESC, word) AS place
    FROM words
    WHERE length(word) > 3
      AND word NOT IN (SELECT word FROM stop_words WHERE list_name IN ('english', 'deep_dive'))
    GROUP BY brand, positive, word
    QUALIFY place <= 50
), one_sided AS (
    SELECT * FROM pools QUALIFY count(*) OVER (PARTITION BY brand, word) = 1
), lists AS (
    SELECT brand,
           (list(word ORDER BY place) FILTER (positive))[:8] AS pros,
           (list(word ORDER BY place) FILTER (NOT positive))[:8] AS cons
    FROM one_sided
    GROUP BY brand
)
SELECT brand, review_count, coalesce(pros, []) AS pros, coalesce(cons, []) AS cons
FROM brands LEFT JOIN lists USING (brand)
WHERE review_count > 20
