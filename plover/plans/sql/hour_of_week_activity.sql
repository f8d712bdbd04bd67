SELECT strftime(event_time("timestamp"), '%a') AS weekday, CAST(hour(event_time("timestamp")) AS INTEGER) AS hour,
       count(*) AS posts, CAST(sum(engagement) AS DOUBLE) / count(engagement) AS avg_engagement
FROM analytics_data WHERE event_time("timestamp") IS NOT NULL GROUP BY 1, 2
