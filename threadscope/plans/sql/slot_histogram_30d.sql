WITH d AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
         CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot
  FROM typed WHERE depth = 1
)
SELECT ds - k * 86400000 AS window_start, slot, count(*) AS n
FROM d, range(0, 30) t(k) GROUP BY ALL
