WITH p AS (
  SELECT CAST(event_time("timestamp") AS DATE) AS "day", "language", count(*) AS posts,
         CAST(sum(engagement) AS BIGINT) AS total_engagement
  FROM analytics_data WHERE event_time("timestamp") IS NOT NULL GROUP BY 1, 2)
SELECT "day", "language", posts, total_engagement, posts / sum(posts) OVER (PARTITION BY "day") AS share FROM p
