SELECT r.topic_partition, r.msg_offset, r.comment_id,
       arg_max(d.root_id, d.msg_offset) AS root_id,
       arg_max(d.credited_user_id, d.msg_offset) AS credited_user_id, r.created_at
FROM feed_valid r JOIN feed_direct d
  ON d.topic_partition = r.topic_partition AND d.comment_id = r.in_reply_to AND d.msg_offset < r.msg_offset
WHERE r.depth = 3
GROUP BY r.topic_partition, r.msg_offset, r.comment_id, r.created_at
