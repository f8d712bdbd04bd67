SELECT id, "timestamp", user_id, username, followers, engagement, "language", location,
       event_time("timestamp") AS event_time
FROM analytics_data
WHERE event_time("timestamp") >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR
