SELECT id_str, text, created_at,
       CASE WHEN len(hashtags) > 0 THEN hashtags[1] ELSE 'NoHashtag' END AS hashtags,
       "user".id_str AS user_id, "user".screen_name AS user_name,
       retweet_count, favorite_count, lang
FROM tweets
