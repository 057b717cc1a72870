WITH s AS (
  WITH c AS (
    SELECT created_at, user_id, likes, 0 AS replies FROM valid WHERE depth = 1
    UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM direct_credit
    UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM nested_credit
  ), d AS (
    SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start, user_id,
           CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(replies) AS BIGINT) AS replies
    FROM c GROUP BY ALL
  )
  SELECT window_start, user_id, likes, replies,
         CAST(CAST(likes AS DECIMAL(20, 0)) * 0.3 + CAST(replies AS DECIMAL(20, 0)) * 0.7 AS DOUBLE) AS score
  FROM d
)
SELECT CAST(epoch_ms(time_bucket(INTERVAL 7 DAY, make_timestamp(window_start * 1000), TIMESTAMP '2018-01-01')) AS BIGINT) AS window_start,
       CAST(row_number() OVER (PARTITION BY time_bucket(INTERVAL 7 DAY, make_timestamp(window_start * 1000), TIMESTAMP '2018-01-01')
         ORDER BY CAST(likes AS DECIMAL(20, 0)) * 0.3 + CAST(replies AS DECIMAL(20, 0)) * 0.7 DESC, user_id, window_start) AS INTEGER) AS rank,
       window_start AS day_start, user_id, score
FROM s QUALIFY rank <= 10
