SELECT * EXCLUDE (published_at, reason, payload) FROM feed_typed WHERE reason IS NULL
