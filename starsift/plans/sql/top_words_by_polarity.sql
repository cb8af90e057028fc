WITH words AS (
    SELECT CASE WHEN overall > 3 THEN 'positive' ELSE 'negative' END AS polarity,
           unnest(string_split(lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')), ' ')) AS word
    FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall)
)
SELECT polarity,
       row_number() OVER (PARTITION BY polarity ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS occurrences
FROM words
WHERE length(word) > 3
  AND word NOT IN (SELECT word FROM stop_words WHERE list_name IN ('english', 'keywords'))
GROUP BY polarity, word
QUALIFY place <= 50
