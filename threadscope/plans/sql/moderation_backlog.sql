WITH w AS (
  SELECT comment_id, created_at,
         unnest(generate_series(CAST(ceil(epoch(created_at) / 3600) AS BIGINT),
                                CAST(ceil(epoch(approved_at) / 3600) AS BIGINT) - 1)) AS h
  FROM typed WHERE approved_at > created_at
)
SELECT make_timestamp(h * 3600000000) AS as_of, count(DISTINCT comment_id) AS waiting,
       min(created_at) AS oldest_created_at
FROM w GROUP BY h
