SELECT location, count(DISTINCT user_id) AS users, count(*) AS "rows" FROM analytics_data GROUP BY location
