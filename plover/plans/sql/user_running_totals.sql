SELECT id, user_id, event_time("timestamp") AS event_time, engagement,
       count(*) OVER w AS running_posts, CAST(sum(engagement) OVER w AS BIGINT) AS running_engagement
FROM analytics_data
WHERE user_id IS NOT NULL AND event_time("timestamp") IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time("timestamp"), id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
