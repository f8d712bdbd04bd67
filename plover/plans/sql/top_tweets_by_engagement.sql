SELECT CAST(row_number() OVER (ORDER BY engagement DESC, id_str) AS INTEGER) AS "rank", id_str, user_name, hashtags, engagement
FROM (SELECT id_str, user_name, hashtags, CAST(retweet_count AS BIGINT) + favorite_count AS engagement
      FROM raw_tweets WHERE retweet_count IS NOT NULL AND favorite_count IS NOT NULL
      ORDER BY engagement DESC, id_str LIMIT 10)
