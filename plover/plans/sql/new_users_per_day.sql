SELECT CAST(first_time AS DATE) AS first_day, count(*) AS new_users FROM (
  SELECT user_id, min(event_time(created_at)) AS first_time FROM raw_tweets
  WHERE user_id IS NOT NULL AND event_time(created_at) IS NOT NULL GROUP BY user_id)
GROUP BY 1
