SELECT "timestamp", user_id, username, followers, engagement, "language", location,
       count(*) AS copies, min(id) AS first_id
FROM analytics_data
GROUP BY "timestamp", user_id, username, followers, engagement, "language", location
HAVING count(*) >= 2
