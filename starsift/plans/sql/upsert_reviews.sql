WITH voted AS (
    SELECT *,
           trim(replace(vote, ',', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN coalesce(try_cast(split_part(digits, '.', 1) AS INTEGER), 0)
                ELSE 0 END AS helpful_votes
    FROM raw_reviews
), winners AS (
    SELECT reviewer_id AS user_id, asin AS product_id, unix_review_time,
           CASE WHEN NOT isnan(overall) THEN overall END AS stars, helpful_votes AS votes
    FROM voted
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND unix_review_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin, unix_review_time
                               ORDER BY votes DESC, stars DESC NULLS LAST) = 1
)
SELECT coalesce(reviews.review_id,
                (SELECT coalesce(max(review_id), 0) FROM reviews)
                + row_number() OVER (PARTITION BY reviews.review_id IS NULL
                                     ORDER BY unix_review_time, user_id, product_id)) AS review_id,
       user_id, product_id, unix_review_time,
       CASE WHEN votes IS NULL THEN overall ELSE stars END AS overall,
       coalesce(votes, helpful_votes) AS helpful_votes,
       CASE WHEN reviews.review_id IS NULL THEN 'inserted'
            WHEN votes IS NULL THEN 'stored'
            ELSE 'updated' END AS origin
FROM reviews FULL JOIN winners USING (user_id, product_id, unix_review_time)
