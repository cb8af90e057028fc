WITH added AS (
    SELECT reviewer_id, reviewer_name FROM raw_reviews
    EXCEPT
    SELECT user_id, reviewer_name FROM reviewers
)
SELECT user_id, reviewer_name, 'stored' AS origin
FROM reviewers
UNION ALL
SELECT reviewer_id, reviewer_name,
       CASE WHEN EXISTS (SELECT 1 FROM reviewers WHERE user_id IS NOT DISTINCT FROM reviewer_id)
            THEN 'new_name' ELSE 'new_user' END
FROM added
