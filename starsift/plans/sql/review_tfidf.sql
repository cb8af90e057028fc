WITH used AS (
    SELECT * FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall) AND length(review_text) > 5
), words AS (
    SELECT review_id, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word FROM used
), vocabulary AS (
    SELECT word, count(*) AS term_count, count(DISTINCT review_id) AS doc_count,
           ln(((SELECT count(*) FROM used) + 1) / (doc_count + 1)) AS idf
    FROM words
    WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name IN ('english', 'sentiment'))
    GROUP BY word
    HAVING doc_count >= 10
    ORDER BY term_count DESC, word
    LIMIT 10000
)
SELECT review_id, word, count(*)::INTEGER AS tf, count(*) * idf AS weight
FROM words JOIN vocabulary USING (word)
GROUP BY review_id, word, idf
