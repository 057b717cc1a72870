-- Accepted archive records, typed: no field missing and the six strict
-- numeric fields are 32-bit integers written as an optional sign and digits.
SELECT
  file_name,
  CAST(line_no AS BIGINT) AS line_no,
  make_timestamp(CAST(approveDate AS BIGINT) * 1000000) AS approved_at,
  articleId AS article_id,
  CAST(articleWordCount AS INTEGER) AS article_word_count,
  CAST(commentID AS BIGINT) AS comment_id,
  commentType AS comment_type,
  make_timestamp(CAST(createDate AS BIGINT) * 1000000) AS created_at,
  CAST(depth AS INTEGER) AS depth,
  coalesce(lower(editorsSelection) = 'true', false) AS editors_selection,
  CAST(inReplyTo AS BIGINT) AS in_reply_to,
  parentUserDispalyName AS parent_user_name,
  CAST(nullif(CASE WHEN regexp_full_match(recommendations, '[+-]?[0-9]+')
                   THEN TRY_CAST(recommendations AS INTEGER) END, -1) AS BIGINT) AS recommendations,
  sectionName AS section_name,
  userDisplayName AS user_name,
  CAST(nullif(CASE WHEN regexp_full_match(userID, '[+-]?[0-9]+')
                   THEN TRY_CAST(userID AS INTEGER) END, -1) AS BIGINT) AS user_id,
  userLocation AS user_location
FROM comment_archive
WHERE approveDate IS NOT NULL AND articleId IS NOT NULL AND articleWordCount IS NOT NULL
  AND commentID IS NOT NULL AND commentType IS NOT NULL AND createDate IS NOT NULL
  AND depth IS NOT NULL AND editorsSelection IS NOT NULL AND inReplyTo IS NOT NULL
  AND parentUserDispalyName IS NOT NULL AND recommendations IS NOT NULL
  AND sectionName IS NOT NULL AND userDisplayName IS NOT NULL AND userID IS NOT NULL
  AND userLocation IS NOT NULL
  AND regexp_full_match(approveDate, '[+-]?[0-9]+') AND TRY_CAST(approveDate AS INTEGER) IS NOT NULL
  AND regexp_full_match(articleWordCount, '[+-]?[0-9]+') AND TRY_CAST(articleWordCount AS INTEGER) IS NOT NULL
  AND regexp_full_match(commentID, '[+-]?[0-9]+') AND TRY_CAST(commentID AS INTEGER) IS NOT NULL
  AND regexp_full_match(createDate, '[+-]?[0-9]+') AND TRY_CAST(createDate AS INTEGER) IS NOT NULL
  AND regexp_full_match(depth, '[+-]?[0-9]+') AND TRY_CAST(depth AS INTEGER) IS NOT NULL
  AND regexp_full_match(inReplyTo, '[+-]?[0-9]+') AND TRY_CAST(inReplyTo AS INTEGER) IS NOT NULL
