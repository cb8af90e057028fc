WITH first_listings AS (
    SELECT * FROM products
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id)
), priced AS (
    SELECT *,
           trim(replace(price, '$', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(digits AS DOUBLE) END AS amount
    FROM raw_products
), changes AS (
    SELECT * FROM priced
    WHERE asin IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY asin)
)
SELECT product_id, brand, main_cat, price, also_buy, 'stored' AS origin
FROM first_listings
WHERE product_id NOT IN (SELECT asin FROM changes)
UNION ALL
SELECT asin, brand, replace(main_cat, '&amp;', '&'), amount, also_buy,
       CASE WHEN asin IN (SELECT product_id FROM products) THEN 'updated' ELSE 'inserted' END
FROM changes
