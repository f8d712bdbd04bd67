WITH r AS (
  SELECT user_id, followers, event_time("timestamp") AS t, id,
         lag(followers) OVER (PARTITION BY user_id ORDER BY event_time("timestamp"), id) AS prev
  FROM analytics_data
  WHERE user_id IS NOT NULL AND followers IS NOT NULL AND event_time("timestamp") IS NOT NULL)
SELECT user_id, count(*) AS posts,
       count(*) FILTER (WHERE prev IS NOT NULL AND followers <> prev) AS changes,
       max(abs(CAST(followers AS BIGINT) - prev)) AS max_jump,
       arg_min(followers, (t, id)) AS first_followers, arg_max(followers, (t, id)) AS last_followers
FROM r GROUP BY user_id
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND followers <> prev) > 0
