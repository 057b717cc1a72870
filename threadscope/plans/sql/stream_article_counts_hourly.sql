SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS window_start, article_id, count(*) AS n
FROM feed_ok
WHERE time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR <= clock
GROUP BY ALL
