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
