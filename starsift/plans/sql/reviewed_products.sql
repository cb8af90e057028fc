SELECT line_no, asin AS product_id, title, brand
FROM raw_products
WHERE asin IN (SELECT asin FROM raw_reviews)
