SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
  CASE
    WHEN approveDate IS NULL OR articleId IS NULL OR articleWordCount IS NULL OR commentID IS NULL
      OR commentType IS NULL OR createDate IS NULL OR depth IS NULL OR editorsSelection IS NULL
      OR inReplyTo IS NULL OR parentUserDispalyName IS NULL OR recommendations IS NULL
      OR sectionName IS NULL OR userDisplayName IS NULL OR userID IS NULL OR userLocation IS NULL THEN 'short'
    WHEN NOT coalesce(regexp_full_match(approveDate, '[+-]?[0-9]+') AND TRY_CAST(approveDate AS INTEGER) IS NOT NULL, false) THEN 'approveDate'
    WHEN NOT coalesce(regexp_full_match(articleWordCount, '[+-]?[0-9]+') AND TRY_CAST(articleWordCount AS INTEGER) IS NOT NULL, false) THEN 'articleWordCount'
    WHEN NOT coalesce(regexp_full_match(commentID, '[+-]?[0-9]+') AND TRY_CAST(commentID AS INTEGER) IS NOT NULL, false) THEN 'commentID'
    WHEN NOT coalesce(regexp_full_match(createDate, '[+-]?[0-9]+') AND TRY_CAST(createDate AS INTEGER) IS NOT NULL, false) THEN 'createDate'
    WHEN NOT coalesce(regexp_full_match(depth, '[+-]?[0-9]+') AND TRY_CAST(depth AS INTEGER) IS NOT NULL, false) THEN 'depth'
    WHEN NOT coalesce(regexp_full_match(inReplyTo, '[+-]?[0-9]+') AND TRY_CAST(inReplyTo AS INTEGER) IS NOT NULL, false) THEN 'inReplyTo'
  END AS reason,
  concat_ws(',', coalesce(approveDate, ''), coalesce(articleId, ''), coalesce(articleWordCount, ''),
    coalesce(commentID, ''), coalesce(commentType, ''), coalesce(createDate, ''), coalesce(depth, ''),
    coalesce(editorsSelection, ''), coalesce(inReplyTo, ''), coalesce(parentUserDispalyName, ''),
    coalesce(recommendations, ''), coalesce(sectionName, ''), coalesce(userDisplayName, ''),
    coalesce(userID, ''), coalesce(userLocation, '')) AS raw_line
FROM comment_archive
WHERE reason IS NOT NULL
