SELECT file_name, line_no, user_id,
       line_no = min(line_no) OVER (PARTITION BY file_name, user_id) AS first_comment
FROM valid WHERE depth = 1
