SELECT file_name, line_no, comment_id, root_id, credited_user_id, created_at FROM direct_credit
