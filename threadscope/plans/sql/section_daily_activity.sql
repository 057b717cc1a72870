SELECT CAST(t.created_at AS DATE) AS day, a.section_name AS section,
       count(*) AS comments, count(DISTINCT t.article_id) AS articles
FROM typed t LEFT JOIN articles a ON t.article_id = a.article_id
GROUP BY ALL
