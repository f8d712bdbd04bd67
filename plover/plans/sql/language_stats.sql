SELECT "language", count(*) AS tweet_count, CAST(sum(engagement) AS DOUBLE) / count(engagement) AS avg_engagement,
       CAST(sum(engagement) AS BIGINT) AS total_engagement
FROM analytics_data GROUP BY "language"
