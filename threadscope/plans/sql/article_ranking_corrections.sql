WITH w AS (
  SELECT article_id, created_at, CAST(epoch_ms(time_bucket(INTERVAL 1 HOUR, created_at)) AS BIGINT) AS hs,
         max(created_at) OVER (PARTITION BY file_name ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM typed
), h AS (
  SELECT article_id, hs, coalesce(epoch_ms(wm) >= hs + 3600000 - 1, false) AS late FROM w
), c AS (
  SELECT '1h' AS horizon, hs AS window_start, article_id, late FROM h
  UNION ALL SELECT '24h', hs - k * 3600000, article_id, late FROM h, range(0, 24) t(k)
  UNION ALL SELECT '7d', (hs // 86400000 - k) * 86400000, article_id, late FROM h, range(0, 7) t(k)
), n AS (
  SELECT horizon, window_start, article_id, count(*) AS restated, count(*) FILTER (NOT late) AS published
  FROM c GROUP BY ALL
), a AS (
  SELECT horizon, window_start, article_id, restated AS n,
         row_number() OVER (PARTITION BY horizon, window_start ORDER BY restated DESC, article_id) AS rank FROM n
), b AS (
  SELECT horizon, window_start, article_id, published AS n,
         row_number() OVER (PARTITION BY horizon, window_start ORDER BY published DESC, article_id) AS rank
  FROM n WHERE published > 0
)
SELECT a.horizon, a.window_start, CAST(a.rank AS INTEGER) AS rank, b.article_id AS published_article_id,
       b.n AS published_n, a.article_id AS restated_article_id, a.n AS restated_n
FROM a LEFT JOIN b USING (horizon, window_start, rank)
WHERE a.rank <= 3 AND (a.article_id IS DISTINCT FROM b.article_id OR a.n IS DISTINCT FROM b.n)
