SELECT min(id) AS id, "timestamp", user_id, username, followers, engagement, "language", location
FROM analytics_data
GROUP BY "timestamp", user_id, username, followers, engagement, "language", location
