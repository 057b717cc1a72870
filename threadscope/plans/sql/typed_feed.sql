-- Decoded topic messages: a complete JSON object with only the 15 known
-- fields, each absent, null or of its JSON type (32-bit integers except the
-- two epoch-millisecond times).
WITH m AS (
  SELECT topic_partition, msg_offset, published_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM comment_feed
), checked AS (
  SELECT *,
    j IS NOT NULL
    AND coalesce(json_type(j, '$.approveDate') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(j, '$.createDate') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(j, '$.articleWordCount') = 'NULL' OR (json_type(j, '$.articleWordCount') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.articleWordCount') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.commentID') = 'NULL' OR (json_type(j, '$.commentID') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.commentID') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.depth') = 'NULL' OR (json_type(j, '$.depth') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.depth') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.inReplyTo') = 'NULL' OR (json_type(j, '$.inReplyTo') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.inReplyTo') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.recommendations') = 'NULL' OR (json_type(j, '$.recommendations') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.recommendations') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.userID') = 'NULL' OR (json_type(j, '$.userID') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.userID') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(j, '$.editorsSelection') IN ('BOOLEAN', 'NULL'), true)
    AND coalesce(json_type(j, '$.articleId') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.commentType') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.parentUserDispalyName') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.sectionName') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.userDisplayName') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.userLocation') IN ('VARCHAR', 'NULL'), true) AS well_typed,
    j IS NOT NULL AND len(list_filter(json_keys(j), lambda k: k NOT IN (
      'approveDate', 'articleId', 'articleWordCount', 'commentID', 'commentType', 'createDate', 'depth',
      'editorsSelection', 'inReplyTo', 'parentUserDispalyName', 'recommendations', 'sectionName',
      'userDisplayName', 'userID', 'userLocation'))) > 0 AS has_unknown
  FROM m
)
SELECT topic_partition, msg_offset, published_at,
  make_timestamp(coalesce(CAST(json_extract(j, '$.approveDate') AS BIGINT), 0) * 1000) AS approved_at,
  json_extract_string(j, '$.articleId') AS article_id,
  coalesce(CAST(json_extract(j, '$.articleWordCount') AS INTEGER), 0) AS article_word_count,
  coalesce(CAST(json_extract(j, '$.commentID') AS BIGINT), 0) AS comment_id,
  json_extract_string(j, '$.commentType') AS comment_type,
  make_timestamp(coalesce(CAST(json_extract(j, '$.createDate') AS BIGINT), 0) * 1000) AS created_at,
  coalesce(CAST(json_extract(j, '$.depth') AS INTEGER), 0) AS depth,
  coalesce(CAST(json_extract(j, '$.editorsSelection') AS BOOLEAN), false) AS editors_selection,
  coalesce(CAST(json_extract(j, '$.inReplyTo') AS BIGINT), 0) AS in_reply_to,
  json_extract_string(j, '$.parentUserDispalyName') AS parent_user_name,
  nullif(coalesce(CAST(json_extract(j, '$.recommendations') AS BIGINT), 0), -1) AS recommendations,
  json_extract_string(j, '$.sectionName') AS section_name,
  json_extract_string(j, '$.userDisplayName') AS user_name,
  nullif(coalesce(CAST(json_extract(j, '$.userID') AS BIGINT), 0), -1) AS user_id,
  json_extract_string(j, '$.userLocation') AS user_location,
  CASE WHEN NOT well_typed THEN 'invalid' WHEN has_unknown THEN 'unknown_field' END AS reason,
  payload
FROM checked
