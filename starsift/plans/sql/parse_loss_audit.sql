WITH judged AS (
    SELECT 'price' AS field_name, price AS spelling,
           CASE WHEN coalesce(trim(price, ' '), '') = '' THEN 'missing'
                WHEN regexp_full_match(replace(price, '$', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
                    THEN 'parsed'
                WHEN regexp_full_match(translate(price, '$,', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
                    THEN 'has_commas'
                ELSE 'unreadable' END AS outcome
    FROM raw_products
    UNION ALL
    SELECT 'vote', vote,
           CASE WHEN coalesce(trim(vote, ' '), '') = '' THEN 'missing'
                WHEN regexp_full_match(replace(vote, ',', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
                     AND try_cast(split_part(replace(vote, ',', ''), '.', 1) AS INTEGER) IS NOT NULL
                    THEN 'parsed'
                ELSE 'unreadable' END
    FROM raw_reviews
)
SELECT field_name, outcome, count(*) AS row_count, min(spelling) AS example
FROM judged
GROUP BY field_name, outcome
