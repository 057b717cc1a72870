SELECT topic_partition, msg_offset, reason, payload FROM feed_typed WHERE reason IS NOT NULL
