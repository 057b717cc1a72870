SELECT created_at, user_id, likes, 0 AS replies FROM feed_valid WHERE depth = 1
UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM feed_direct
UNION ALL SELECT created_at, credited_user_id, 0, 1 FROM feed_nested
