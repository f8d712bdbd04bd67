SELECT user_name, count(DISTINCT user_id) AS accounts, count(*) AS posts
FROM raw_tweets WHERE user_id IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_name HAVING count(DISTINCT user_id) >= 2
