SELECT t.article_id,
       CAST(floor((epoch_ms(min(t.created_at)) - epoch_ms(any_value(a.published_at))) / 1000) AS BIGINT) AS first_comment_delay_s,
       count(*) FILTER (WHERE t.created_at >= a.published_at AND t.created_at < a.published_at + INTERVAL 1 DAY) AS first_day_comments,
       count(*) AS comments
FROM typed t JOIN articles a ON t.article_id = a.article_id
WHERE a.published_at IS NOT NULL
GROUP BY t.article_id
