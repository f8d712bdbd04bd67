WITH d AS (
  SELECT "user".id_str AS user_id, "user".screen_name AS screen_name, "user".name AS name,
         "user".followers_count AS followers_count, "user".location AS location,
         event_time(created_at) AS et, TRY_CAST(id_str AS DECIMAL(38, 0)) AS post_num
  FROM tweets WHERE "user" IS NOT NULL AND "user".id_str IS NOT NULL AND event_time(created_at) IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY et DESC, post_num DESC NULLS LAST,
         followers_count DESC NULLS LAST, screen_name ASC NULLS LAST, name ASC NULLS LAST, location ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS posts
  FROM d)
SELECT user_id, screen_name, name, followers_count, location, et AS last_seen, posts FROM r WHERE rn = 1
