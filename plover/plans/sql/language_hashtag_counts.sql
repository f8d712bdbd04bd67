SELECT lang, hashtags, count(*) AS posts,
       avg(CAST(retweet_count AS BIGINT) + favorite_count) AS avg_engagement
FROM raw_tweets GROUP BY lang, hashtags
