SELECT * FROM (
  SELECT username, count(*) AS tweet_count, CAST(sum(followers) AS BIGINT) AS total_followers,
         CAST(sum(followers) AS DOUBLE) / count(followers) AS avg_followers,
         CAST(sum(engagement) AS BIGINT) AS total_engagement
  FROM analytics_data GROUP BY username)
ORDER BY total_engagement DESC NULLS LAST, username ASC NULLS LAST LIMIT 5
