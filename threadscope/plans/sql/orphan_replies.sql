WITH r AS (SELECT * FROM typed WHERE depth IN (2, 3)),
f AS (
  SELECT r.file_name, r.line_no, r.comment_id, r.in_reply_to, r.depth,
    bool_or(p.line_no < r.line_no AND p.recommendations IS NOT NULL AND p.user_id IS NOT NULL) AS earlier_valid,
    bool_or(p.line_no < r.line_no) AS earlier_any,
    bool_or(p.line_no > r.line_no) AS later_any
  FROM r LEFT JOIN typed p
    ON p.file_name = r.file_name AND p.comment_id = r.in_reply_to AND p.depth = r.depth - 1
  GROUP BY ALL
)
SELECT file_name, line_no, comment_id, in_reply_to, depth,
  CASE WHEN coalesce(earlier_any, false) THEN 'parent_invalid'
       WHEN coalesce(later_any, false) THEN 'parent_later' ELSE 'missing' END AS reason
FROM f WHERE NOT coalesce(earlier_valid, false)
