SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start, user_id,
       CAST(sum(likes) AS BIGINT) AS likes
FROM valid WHERE depth = 1 GROUP BY ALL
