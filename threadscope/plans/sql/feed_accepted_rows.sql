-- Accepted topic messages with the greatest accepted event time (the point up
-- to which windows are closed).
SELECT * EXCLUDE (reason, payload), max(created_at) OVER () AS clock
FROM feed_typed WHERE reason IS NULL
