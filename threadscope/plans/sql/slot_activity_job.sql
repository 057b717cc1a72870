WITH a AS (
  WITH d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
           CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot, clock
    FROM feed_ok WHERE depth = 1
  )
  SELECT ds - k * 86400000::BIGINT AS window_start, slot, count(*) AS n
  FROM d, range(0, 1) t(k)
  WHERE ds - k * 86400000::BIGINT + 1 * 86400000::BIGINT <= epoch_ms(clock)
  GROUP BY ALL
), b AS (
  WITH d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
           CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot, clock
    FROM feed_ok WHERE depth = 1
  )
  SELECT ds - k * 86400000::BIGINT AS window_start, slot, count(*) AS n
  FROM d, range(0, 7) t(k)
  WHERE ds - k * 86400000::BIGINT + 7 * 86400000::BIGINT <= epoch_ms(clock)
  GROUP BY ALL
), c AS (
  WITH d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds,
           CAST(2 * floor(hour(created_at) / 2) AS INTEGER) AS slot, clock
    FROM feed_ok WHERE depth = 1
  )
  SELECT ds - k * 86400000::BIGINT AS window_start, slot, count(*) AS n
  FROM d, range(0, 30) t(k)
  WHERE ds - k * 86400000::BIGINT + 30 * 86400000::BIGINT <= epoch_ms(clock)
  GROUP BY ALL
)
SELECT '1d' AS horizon, * FROM a UNION ALL SELECT '7d', * FROM b UNION ALL SELECT '30d', * FROM c
