WITH h AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS hs, article_id
  FROM typed
)
SELECT hs - k * 3600000 AS window_start, article_id, count(*) AS n
FROM h, range(0, 24) t(k)
GROUP BY ALL
