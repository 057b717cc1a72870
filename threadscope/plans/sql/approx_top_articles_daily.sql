WITH c AS (
  SELECT CAST(created_at AS DATE) AS day, article_id, count(*) AS n FROM typed GROUP BY ALL
)
SELECT day, article_id, n FROM c
QUALIFY n >= 0.01 * sum(n) OVER (PARTITION BY day)
