WITH d1 AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start,
         CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot, count(*) AS n
  FROM typed WHERE depth = 1 GROUP BY ALL
), d7 AS (
  WITH d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
           CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot
    FROM typed WHERE depth = 1
  )
  SELECT ds - k * 86400000 AS window_start, slot, count(*) AS n
  FROM d, range(0, 7) t(k) GROUP BY ALL
), d30 AS (
  WITH d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
           CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot
    FROM typed WHERE depth = 1
  )
  SELECT ds - k * 86400000 AS window_start, slot, count(*) AS n
  FROM d, range(0, 30) t(k) GROUP BY ALL
), u AS (
  SELECT '1d' AS horizon, * FROM d1 UNION ALL SELECT '7d', * FROM d7 UNION ALL SELECT '30d', * FROM d30
)
SELECT horizon, window_start,
       '(' || window_start || ',{' || string_agg(slot || '=' || n, ', ' ORDER BY slot) || '})' AS line
FROM u GROUP BY horizon, window_start
