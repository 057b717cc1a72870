SELECT comment_id, count(*) AS copies,
  count(DISTINCT (approved_at, article_id, article_word_count, comment_id, comment_type, created_at, depth,
    editors_selection, in_reply_to, parent_user_name, recommendations, section_name, user_name, user_id,
    user_location)) AS versions,
  count(DISTINCT file_name) AS files
FROM typed GROUP BY comment_id HAVING count(*) >= 2
