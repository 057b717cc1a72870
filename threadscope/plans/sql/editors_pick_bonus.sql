SELECT file_name, line_no, recommendations,
  CASE WHEN editors_selection AND comment_type = 'comment'
       THEN recommendations + CAST(trunc(recommendations * 10 / 100.0) AS BIGINT)
       ELSE recommendations END AS likes
FROM typed
