SELECT location, count(*) AS user_count, CAST(sum(followers) AS BIGINT) AS total_followers,
       CAST(sum(engagement) AS DOUBLE) / count(engagement) AS avg_engagement
FROM analytics_data GROUP BY location
