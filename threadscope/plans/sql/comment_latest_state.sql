SELECT comment_id, topic_partition, msg_offset, approved_at, article_id, article_word_count, comment_type,
       created_at, depth, editors_selection, in_reply_to, parent_user_name, recommendations, section_name,
       user_name, user_id, user_location
FROM feed_typed WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY published_at DESC, topic_partition DESC, msg_offset DESC) = 1
