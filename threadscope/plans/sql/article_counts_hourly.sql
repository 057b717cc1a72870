SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS window_start,
       article_id, count(*) AS n
FROM typed GROUP BY ALL
