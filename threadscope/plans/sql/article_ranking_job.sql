WITH a AS (
  WITH b AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS bs, article_id, clock FROM feed_ok
  ), c AS (
    SELECT bs - k * 3600000::BIGINT AS window_start, article_id, count(*) AS n, max(clock) AS clock
    FROM b, range(0, 1) t(k) GROUP BY ALL
  )
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
         article_id, n
  FROM c WHERE window_start + 1 * 3600000::BIGINT <= epoch_ms(clock)
  QUALIFY rank <= 3
), b AS (
  WITH b AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS bs, article_id, clock FROM feed_ok
  ), c AS (
    SELECT bs - k * 3600000::BIGINT AS window_start, article_id, count(*) AS n, max(clock) AS clock
    FROM b, range(0, 24) t(k) GROUP BY ALL
  )
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
         article_id, n
  FROM c WHERE window_start + 24 * 3600000::BIGINT <= epoch_ms(clock)
  QUALIFY rank <= 3
), c AS (
  WITH b AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS bs, article_id, clock FROM feed_ok
  ), c AS (
    SELECT bs - k * 86400000::BIGINT AS window_start, article_id, count(*) AS n, max(clock) AS clock
    FROM b, range(0, 7) t(k) GROUP BY ALL
  )
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
         article_id, n
  FROM c WHERE window_start + 7 * 86400000::BIGINT <= epoch_ms(clock)
  QUALIFY rank <= 3
)
SELECT '1h' AS horizon, * FROM a UNION ALL SELECT '24h', * FROM b UNION ALL SELECT '7d', * FROM c
