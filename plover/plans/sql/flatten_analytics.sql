SELECT created_at AS "timestamp", "user".id_str AS user_id, "user".screen_name AS username,
       "user".followers_count AS followers,
       CASE WHEN CAST(retweet_count AS BIGINT) + favorite_count BETWEEN -2147483648 AND 2147483647
            THEN CAST(CAST(retweet_count AS BIGINT) + favorite_count AS INTEGER) END AS engagement,
       lang AS "language",
       CASE WHEN "user".location IS NULL OR "user".location = '' THEN 'Unknown' ELSE "user".location END AS location
FROM tweets
