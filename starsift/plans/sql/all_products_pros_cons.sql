WITH used AS (
    SELECT * FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall) AND review_text IS NOT NULL
), sides AS (
    SELECT product_id, count(*) FILTER (overall > 3) AS positive_reviews,
           count(*) FILTER (overall <= 3) AS negative_reviews
    FROM used
    GROUP BY product_id
), words AS (
    SELECT product_id, overall > 3 AS positive,
           unnest(string_split(lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')), ' ')) AS word
    FROM used
), pools AS (
    SELECT product_id, positive, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY product_id, positive ORDER BY count(*) DESC, word) AS place
    FROM words
    WHERE length(word) > 3
      AND word NOT IN (SELECT word FROM stop_words WHERE list_name IN ('english', 'keywords'))
    GROUP BY product_id, positive, word
    QUALIFY place <= 50
), one_sided AS (
    SELECT * FROM pools QUALIFY count(*) OVER (PARTITION BY product_id, word) = 1
), lists AS (
    SELECT product_id,
           (list(word ORDER BY place) FILTER (positive))[:10] AS pros,
           (list(word ORDER BY place) FILTER (NOT positive))[:10] AS cons
    FROM one_sided
    GROUP BY product_id
)
SELECT sides.*, coalesce(pros, []) AS pros, coalesce(cons, []) AS cons
FROM sides LEFT JOIN lists USING (product_id)
