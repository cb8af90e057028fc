SELECT 'missing_key' AS check_name, count(*) AS violations
FROM reviews WHERE user_id IS NULL OR product_id IS NULL
UNION ALL
SELECT 'bad_rating', count(*)
FROM reviews WHERE overall IS NULL OR isnan(overall) OR overall < 1 OR overall > 5
UNION ALL
SELECT 'unknown_product', count(product_id) FROM reviews ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'unknown_user', count(user_id) FROM reviews ANTI JOIN reviewers USING (user_id)
UNION ALL
SELECT 'repeated_review', count(*) - count(DISTINCT (user_id, product_id, unix_review_time))
FROM reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND unix_review_time IS NOT NULL
UNION ALL
SELECT 'repeated_product', count(*) - count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'unreviewed_product', count(DISTINCT product_id)
FROM products ANTI JOIN reviews USING (product_id)
UNION ALL
SELECT 'several_names', count(user_id)
FROM (SELECT user_id FROM reviewers GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'join_inflation', count(*) - count(DISTINCT review_id)
FROM reviews JOIN products USING (product_id)
