WITH tokens AS (
    SELECT review_id,
           regexp_extract_all(lower(review_text), '[a-z]+') AS spaced_words,
           string_split(lower(regexp_replace(review_text, '[^A-Za-z ]', '', 'g')), ' ') AS pieces,
           (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'english') AS english
    FROM reviews
    WHERE review_text IS NOT NULL
)
SELECT review_id, spaced_words,
       [piece FOR piece IN pieces IF piece <> ''] AS joined_words,
       [word FOR word IN spaced_words IF NOT list_contains(english, word)] AS content_words
FROM tokens
