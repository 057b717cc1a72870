WITH a AS (SELECT * FROM feed_typed WHERE reason IS NULL),
w AS (
  SELECT topic_partition, msg_offset, comment_id, created_at,
         max(created_at) OVER (PARTITION BY topic_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM a
)
SELECT topic_partition, msg_offset, comment_id, created_at, watermark,
       watermark >= time_bucket(INTERVAL 1 DAY, created_at) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND AS late_for_day
FROM w
WHERE watermark >= time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND
