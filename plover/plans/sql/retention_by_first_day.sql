WITH days AS (
  SELECT DISTINCT user_id, CAST(event_time(created_at) AS DATE) AS day
  FROM (SELECT user_id, created_at FROM raw_tweets UNION ALL SELECT user_id, created_at FROM raw_tweets_archive)
  WHERE user_id IS NOT NULL AND event_time(created_at) IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
again AS (SELECT f.user_id, f.first_day, d.day - f.first_day AS n FROM firsts f JOIN days d USING (user_id))
SELECT first_day, count(DISTINCT user_id) AS accounts,
  CASE WHEN first_day + 1 <= (SELECT max(day) FROM days) THEN count(*) FILTER (n = 1) / count(DISTINCT user_id) END AS day_1,
  CASE WHEN first_day + 7 <= (SELECT max(day) FROM days) THEN count(*) FILTER (n = 7) / count(DISTINCT user_id) END AS day_7,
  CASE WHEN first_day + 28 <= (SELECT max(day) FROM days) THEN count(*) FILTER (n = 28) / count(DISTINCT user_id) END AS day_28
FROM again GROUP BY first_day
