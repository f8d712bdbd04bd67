SELECT "language", CAST("rank" AS INTEGER) AS "rank", username, posts, total_engagement FROM (
  SELECT "language", username, count(*) AS posts, CAST(sum(engagement) AS BIGINT) AS total_engagement,
         row_number() OVER (PARTITION BY "language" ORDER BY sum(engagement) DESC NULLS LAST, username ASC NULLS LAST) AS "rank"
  FROM analytics_data GROUP BY "language", username)
WHERE "rank" <= 3
