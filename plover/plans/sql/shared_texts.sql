SELECT text, count(DISTINCT user_id) AS accounts, count(*) AS posts,
       min(event_time(created_at)) AS first_time, max(event_time(created_at)) AS last_time
FROM raw_tweets WHERE text IS NOT NULL AND user_id IS NOT NULL
GROUP BY text HAVING count(DISTINCT user_id) >= 2
