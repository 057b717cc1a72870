SELECT CAST(created_at AS DATE) AS day, article_id,
       count(*) FILTER (WHERE depth = 1) AS direct,
       count(*) FILTER (WHERE depth = 2) AS replies,
       count(*) FILTER (WHERE depth >= 3) AS deep,
       count(*) AS total
FROM typed GROUP BY ALL
