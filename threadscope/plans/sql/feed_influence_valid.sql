SELECT topic_partition, msg_offset, created_at, comment_id, user_id, depth, in_reply_to,
  CASE WHEN editors_selection AND comment_type = 'comment'
       THEN recommendations + CAST(trunc(recommendations * 10 / 100.0) AS BIGINT)
       ELSE recommendations END AS likes, clock
FROM feed_ok WHERE recommendations IS NOT NULL AND user_id IS NOT NULL
