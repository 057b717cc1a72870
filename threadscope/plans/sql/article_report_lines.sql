WITH t1 AS (
  WITH c AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS window_start,
           article_id, count(*) AS n
    FROM typed GROUP BY ALL
  ), r AS (
    SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
           article_id, n
    FROM c
  )
  SELECT * FROM r WHERE rank <= 3
), t24 AS (
  WITH c AS (
    WITH h AS (
      SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS hs, article_id
      FROM typed
    )
    SELECT hs - k * 3600000 AS window_start, article_id, count(*) AS n
    FROM h, range(0, 24) t(k)
    GROUP BY ALL
  ), r AS (
    SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
           article_id, n
    FROM c
  )
  SELECT * FROM r WHERE rank <= 3
), t7 AS (
  WITH c AS (
    WITH d AS (
      SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS ds, article_id
      FROM typed
    )
    SELECT ds - k * 86400000 AS window_start, article_id, count(*) AS n
    FROM d, range(0, 7) t(k)
    GROUP BY ALL
  ), r AS (
    SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, article_id) AS INTEGER) AS rank,
           article_id, n
    FROM c
  )
  SELECT * FROM r WHERE rank <= 3
), e AS (
  SELECT '1h' AS horizon, window_start, string_agg('(' || article_id || ',' || n || ')', ', ' ORDER BY rank) AS entries FROM t1 GROUP BY ALL
  UNION ALL
  SELECT '24h', window_start, string_agg('(' || article_id || ',' || n || ')', ', ' ORDER BY rank) FROM t24 GROUP BY ALL
  UNION ALL
  SELECT '7d', window_start, string_agg('(' || article_id || ',' || n || ')', ', ' ORDER BY rank) FROM t7 GROUP BY ALL
)
SELECT horizon, window_start,
       CASE WHEN horizon = '7d' THEN '(' || window_start || ',[' || entries || '])'
            ELSE window_start || ',[' || entries || ']' END AS line
FROM e
