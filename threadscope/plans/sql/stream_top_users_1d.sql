WITH p AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at, TIMESTAMP '2018-01-01')) AS BIGINT) AS window_start,
         user_id, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(replies) AS BIGINT) AS replies
  FROM feed_contrib GROUP BY ALL
), clock AS (SELECT epoch_ms(max(created_at)) AS c FROM feed_typed WHERE reason IS NULL)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
         ORDER BY CAST(likes AS DECIMAL(20, 0)) * 0.3 + CAST(replies AS DECIMAL(20, 0)) * 0.7 DESC, user_id) AS INTEGER) AS rank,
       user_id, likes, replies,
       CAST(CAST(likes AS DECIMAL(20, 0)) * 0.3 + CAST(replies AS DECIMAL(20, 0)) * 0.7 AS DOUBLE) AS score
FROM p, clock WHERE window_start + 1 * 86400000::BIGINT <= clock.c
QUALIFY rank <= 10
