SELECT id_str, created_at, event_time(created_at) AS event_time FROM raw_tweets
