WITH w AS (
  SELECT file_name, line_no, comment_id, approved_at,
         max(approved_at) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM typed
)
SELECT file_name, line_no, comment_id, approved_at, watermark,
       watermark >= time_bucket(INTERVAL 1 DAY, approved_at) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND AS late_for_day
FROM w
WHERE watermark >= time_bucket(INTERVAL 1 HOUR, approved_at) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND
