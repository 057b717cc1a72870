WITH a AS (
  SELECT DISTINCT user_id,
         CAST(floor((epoch(created_at) - 1514764800) / 604800) AS BIGINT) AS week
  FROM typed WHERE user_id IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT (1514764800 + cohort * 604800) * 1000 AS cohort_start, CAST(week - cohort AS INTEGER) AS weeks_later,
       count(*) AS authors, any_value(cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN s USING (cohort)
GROUP BY cohort, week
