SELECT r.topic_partition, r.msg_offset, r.comment_id, r.in_reply_to AS root_id,
       arg_max(p.user_id, p.msg_offset) AS credited_user_id, r.created_at
FROM feed_valid r JOIN feed_valid p
  ON p.topic_partition = r.topic_partition AND p.comment_id = r.in_reply_to AND p.depth = 1
 AND p.msg_offset < r.msg_offset
WHERE r.depth = 2
GROUP BY r.topic_partition, r.msg_offset, r.comment_id, r.in_reply_to, r.created_at
