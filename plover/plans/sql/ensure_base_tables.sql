SELECT 'raw_tweets' AS table_name, count(*) AS row_count FROM raw_tweets
UNION ALL SELECT 'processed_tweets', count(*) FROM processed_tweets
UNION ALL SELECT 'analytics_data', count(*) FROM analytics_data
