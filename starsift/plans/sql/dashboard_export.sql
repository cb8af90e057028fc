WITH sales AS (
    SELECT brand, main_cat,
           CASE WHEN isfinite(price) THEN price::DECIMAL(24, 9) END AS price,
           CASE WHEN isfinite(overall) THEN overall END AS stars
    FROM reviews JOIN products USING (product_id)
), reports AS (
    SELECT 'top_brands' AS report, brand AS subject, count(*) AS volume,
           round(sum(price), 2)::DOUBLE AS measure, avg(stars) AS mean_stars, 50 AS kept
    FROM sales
    WHERE brand <> ''
    GROUP BY brand
    UNION ALL
    SELECT 'category_issues', main_cat, count(stars),
           round(avg((stars < 3)::INTEGER)::DECIMAL(30, 10), 4)::DOUBLE, avg(stars), NULL
    FROM sales
    GROUP BY main_cat
    HAVING count(stars) > 100
    UNION ALL
    SELECT 'top_users', user_id, count(product_id), sum(helpful_votes)::DOUBLE,
           avg(overall) FILTER (isfinite(overall)), 100
    FROM reviews
    GROUP BY user_id
)
SELECT report,
       row_number() OVER (PARTITION BY report
                          ORDER BY measure DESC NULLS LAST, subject NULLS LAST)::INTEGER AS place,
       subject, volume, measure, round(mean_stars::DECIMAL(30, 10), 2)::DOUBLE AS avg_rating
FROM reports
QUALIFY kept IS NULL OR place <= kept
