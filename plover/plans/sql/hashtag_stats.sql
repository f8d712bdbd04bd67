SELECT hashtags, count(*) AS usage_count, CAST(sum(retweets) AS DOUBLE) / count(retweets) AS avg_retweets,
       CAST(sum(likes) AS DOUBLE) / count(likes) AS avg_likes
FROM processed_tweets GROUP BY hashtags
