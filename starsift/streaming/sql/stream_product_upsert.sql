WITH priced AS (
    SELECT *,
           trim(replace(price, '$', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(digits AS DOUBLE) END AS amount
    FROM raw_products
)
SELECT asin AS product_id, line_no, brand, replace(main_cat, '&amp;', '&') AS main_cat,
       amount AS price, count(*) OVER (PARTITION BY asin) AS version_count
FROM priced
WHERE asin IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY asin)
