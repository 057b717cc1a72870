-- Second-level replies credited through the latest earlier credited first-level reply.
SELECT r.file_name, r.line_no, r.comment_id,
       arg_max(d.root_id, d.line_no) AS root_id,
       arg_max(d.credited_user_id, d.line_no) AS credited_user_id, r.created_at
FROM valid r JOIN direct_credit d
  ON d.file_name = r.file_name AND d.comment_id = r.in_reply_to AND d.line_no < r.line_no
WHERE r.depth = 3
GROUP BY r.file_name, r.line_no, r.comment_id, r.created_at
