SELECT CAST(created_at AS DATE) AS day, article_id, count(DISTINCT user_id) AS commenters
FROM typed WHERE user_id IS NOT NULL GROUP BY ALL
