WITH latest AS (
  SELECT * FROM typed WHERE depth = 1 AND recommendations IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, comment_id ORDER BY line_no DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY recommendations DESC, created_at, comment_id, file_name) AS rank
  FROM latest QUALIFY rank <= 3
), replies AS (
  SELECT file_name, in_reply_to, count(DISTINCT comment_id) AS n FROM typed GROUP BY ALL
)
SELECT r.article_id, CAST(r.rank AS INTEGER) AS rank, r.file_name, r.comment_id, r.user_id, r.user_name, r.created_at,
       r.editors_selection, r.recommendations AS likes, coalesce(a.n, 0) AS replies
FROM ranked r LEFT JOIN replies a ON a.file_name = r.file_name AND a.in_reply_to = r.comment_id
