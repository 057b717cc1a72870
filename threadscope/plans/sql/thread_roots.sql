WITH RECURSIVE nodes AS (
  SELECT file_name, comment_id AS id, arg_max(in_reply_to, line_no) AS parent FROM typed GROUP BY ALL
), walk AS (
  SELECT file_name, id, parent AS cur, 0 AS hops, [id] AS seen FROM nodes
  UNION ALL
  SELECT w.file_name, w.id, n.parent, w.hops + 1, list_append(w.seen, n.id)
  FROM walk w JOIN nodes n ON n.file_name = w.file_name AND n.id = w.cur
  WHERE w.cur <> 0 AND NOT list_contains(w.seen, n.id)
), resolved AS (
  SELECT file_name, id, seen[-1] AS root_id, CAST(hops AS INTEGER) AS hops FROM walk WHERE cur = 0
)
SELECT t.file_name, t.line_no, t.comment_id, r.root_id, r.hops
FROM typed t LEFT JOIN resolved r ON r.file_name = t.file_name AND r.id = t.comment_id
