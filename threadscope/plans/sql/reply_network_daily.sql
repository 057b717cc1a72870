WITH c AS (
  SELECT file_name, line_no, credited_user_id, created_at FROM direct_credit
  UNION ALL SELECT file_name, line_no, credited_user_id, created_at FROM nested_credit
)
SELECT CAST(c.created_at AS DATE) AS day, v.user_id AS from_user_id, c.credited_user_id AS to_user_id,
       count(*) AS replies
FROM c JOIN valid v ON v.file_name = c.file_name AND v.line_no = c.line_no
GROUP BY ALL
