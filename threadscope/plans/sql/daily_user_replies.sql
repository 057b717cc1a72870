WITH c AS (
  SELECT created_at, credited_user_id FROM direct_credit
  UNION ALL SELECT created_at, credited_user_id FROM nested_credit
)
SELECT CAST(epoch_ms(time_bucket(INTERVAL 1 DAY, created_at)) AS BIGINT) AS window_start,
       credited_user_id AS user_id, count(*) AS replies
FROM c GROUP BY ALL
