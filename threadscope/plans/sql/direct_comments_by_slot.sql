SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start,
       CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot, count(*) AS n
FROM typed WHERE depth = 1 GROUP BY ALL
