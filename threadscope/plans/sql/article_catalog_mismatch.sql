WITH j AS (
  SELECT t.article_id, a.article_id IS NOT NULL AS in_catalog,
         a.article_id IS NOT NULL AND (a.section_name IS NULL OR t.section_name <> a.section_name) AS sec_diff,
         a.article_id IS NOT NULL AND (a.article_word_count IS NULL OR t.article_word_count <> a.article_word_count) AS wc_diff
  FROM typed t LEFT JOIN articles a ON t.article_id = a.article_id
)
SELECT article_id, bool_or(in_catalog) AS in_catalog,
       count(*) FILTER (WHERE sec_diff) AS section_mismatches,
       count(*) FILTER (WHERE wc_diff) AS word_count_mismatches
FROM j GROUP BY article_id
HAVING NOT bool_or(in_catalog) OR count(*) FILTER (WHERE sec_diff) > 0 OR count(*) FILTER (WHERE wc_diff) > 0
