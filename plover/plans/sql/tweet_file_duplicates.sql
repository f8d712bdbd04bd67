SELECT id_str, count(*) AS copies,
       count(DISTINCT struct_pack(id_str, text, created_at, hashtags, "user", retweet_count, favorite_count, lang)) AS versions
FROM tweets WHERE id_str IS NOT NULL
GROUP BY id_str HAVING count(*) >= 2
