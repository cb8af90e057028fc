WITH priced AS (
    SELECT *,
           trim(replace(price, '$', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(digits AS DOUBLE) END AS amount
    FROM raw_products
)
SELECT line_no, asin AS product_id,
       regexp_replace(title, '<[^>]+>', ' ', 'g')
           .replace('&nbsp;', ' ').replace('&amp;', '&').replace('&quot;', '"')
           .regexp_replace('[[:space:]]+', ' ', 'g').trim(' ') AS title,
       brand,
       replace(main_cat, '&amp;', '&') AS main_cat,
       amount AS price,
       regexp_replace(sales_rank, '[\[\]">]', '', 'g') AS sales_rank,
       regexp_replace(tech1, '<[^>]+>', '', 'g') AS tech1,
       regexp_replace(tech2, '<[^>]+>', '', 'g') AS tech2,
       [regexp_replace(paragraph, '<[^>]+>', ' ', 'g').replace('&nbsp;', ' ')
            .regexp_replace('[[:space:]]+', ' ', 'g').trim(' ')
        FOR paragraph IN description] AS description,
       regexp_extract_all(similar_item, 'B0[0-9A-Z]{8}') AS similar_item,
       also_buy
FROM priced
