WITH voted AS (
    SELECT *,
           trim(replace(vote, ',', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN coalesce(try_cast(split_part(digits, '.', 1) AS INTEGER), 0)
                ELSE 0 END AS helpful_votes
    FROM raw_reviews
), decoded AS (
    SELECT *,
           regexp_replace(review_text, '<[^>]+>', ' ', 'g')
               .replace('&nbsp;', ' ').replace('&amp;', '&').replace('&quot;', '"')
               .replace('&lt;', '<').replace('&gt;', '>') AS loose_text
    FROM voted
)
SELECT reviewer_id AS user_id, asin AS product_id, overall,
       trim(regexp_replace(loose_text, '[[:space:]]+', ' ', 'g'), ' ') AS review_text,
       summary, verified, style, helpful_votes, unix_review_time,
       CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + floor(unix_review_time / 86400)::INTEGER END AS review_date
FROM decoded
