SELECT CAST(sum(retweets) AS DOUBLE) / count(retweets) AS avg_retweets, max(retweets) AS max_retweets,
       CAST(sum(likes) AS DOUBLE) / count(likes) AS avg_likes, max(likes) AS max_likes
FROM processed_tweets
