WITH ratings AS (
    SELECT product_id, overall,
           ('0x' || left(md5(review_id || ':1234'), 8))::BIGINT % 10000 >= 8000 AS held_out
    FROM reviews
    WHERE product_id IS NOT NULL AND isfinite(overall)
), means AS (
    SELECT product_id, avg(overall) AS score FROM ratings WHERE NOT held_out GROUP BY product_id
), ranked AS (
    SELECT overall > 3 AS positive,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM ratings JOIN means USING (product_id)
    WHERE held_out
)
SELECT count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
