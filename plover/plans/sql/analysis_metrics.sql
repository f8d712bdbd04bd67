SELECT count(DISTINCT username) AS unique_users, count(DISTINCT "language") AS unique_languages,
       CAST(sum(engagement) AS DOUBLE) / count(engagement) AS avg_engagement, max(engagement) AS max_engagement
FROM analytics_data
