WITH contrib AS (
  SELECT created_at, user_id, likes, 0 AS replies FROM valid WHERE depth = 1
  UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM direct_credit
  UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM nested_credit
), daily AS (
  SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start, user_id, sum(likes) AS likes, sum(replies) AS replies
  FROM contrib GROUP BY ALL
), sums AS (
  SELECT window_start, user_id,
         sum(likes) OVER week AS week_likes, sum(replies) OVER week AS week_replies,
         sum(likes) OVER month AS month_likes, sum(replies) OVER month AS month_replies
  FROM daily
  WINDOW week AS (PARTITION BY user_id, floor((window_start - 1514764800000) / 604800000) ORDER BY window_start),
         month AS (PARTITION BY user_id, floor((window_start - 1514764800000) / 2419200000) ORDER BY window_start)
)
SELECT window_start, user_id,
       CAST(week_likes AS BIGINT) AS week_likes, CAST(week_replies AS BIGINT) AS week_replies,
       CAST(CAST(week_likes AS DECIMAL(20, 0)) * 0.3 + CAST(week_replies AS DECIMAL(20, 0)) * 0.7 AS DOUBLE) AS week_score,
       CAST(month_likes AS BIGINT) AS month_likes, CAST(month_replies AS BIGINT) AS month_replies,
       CAST(CAST(month_likes AS DECIMAL(20, 0)) * 0.3 + CAST(month_replies AS DECIMAL(20, 0)) * 0.7 AS DOUBLE) AS month_score
FROM sums
