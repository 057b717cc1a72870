-- First-level replies credited to the latest earlier valid direct comment answered.
SELECT r.file_name, r.line_no, r.comment_id, r.in_reply_to AS root_id,
       arg_max(p.user_id, p.line_no) AS credited_user_id, r.created_at,
       arg_max(p.created_at, p.line_no) AS root_created_at
FROM valid r JOIN valid p
  ON p.file_name = r.file_name AND p.comment_id = r.in_reply_to AND p.depth = 1 AND p.line_no < r.line_no
WHERE r.depth = 2
GROUP BY r.file_name, r.line_no, r.comment_id, r.in_reply_to, r.created_at
