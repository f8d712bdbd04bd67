SELECT id_str AS tweet_id, text, "user".screen_name AS "user",
       CASE WHEN len(hashtags) > 0 THEN hashtags[1] ELSE 'NoHashtag' END AS hashtags,
       created_at AS "timestamp", retweet_count AS retweets, favorite_count AS likes
FROM tweets
