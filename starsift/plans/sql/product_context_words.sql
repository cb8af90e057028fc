WITH used AS (
    SELECT * FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall) AND review_text IS NOT NULL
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
)
SELECT product_id, word,
       praise.occurrences AS positive_count, complaint.occurrences AS negative_count,
       praise.place::INTEGER AS positive_place, complaint.place::INTEGER AS negative_place
FROM pools AS praise JOIN pools AS complaint USING (product_id, word)
WHERE praise.positive AND NOT complaint.positive
