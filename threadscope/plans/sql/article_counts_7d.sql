WITH d AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds, article_id
  FROM typed
)
SELECT ds - k * 86400000 AS window_start, article_id, count(*) AS n
FROM d, range(0, 7) t(k)
GROUP BY ALL
