SELECT count(*) AS total_tweets FROM raw_tweets
