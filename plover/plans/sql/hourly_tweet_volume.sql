SELECT date_trunc('hour', event_time("timestamp")) AS hour_start, count(*) AS posts,
       count(DISTINCT username) AS users, CAST(sum(engagement) AS BIGINT) AS total_engagement
FROM analytics_data WHERE event_time("timestamp") IS NOT NULL GROUP BY 1
