WITH t AS (
  SELECT 'tweets' AS table_name, created_at AS x FROM tweets
  UNION ALL SELECT 'raw_tweets', created_at FROM raw_tweets
  UNION ALL SELECT 'processed_tweets', "timestamp" FROM processed_tweets
  UNION ALL SELECT 'analytics_data', "timestamp" FROM analytics_data)
SELECT table_name,
       CASE WHEN x IS NULL THEN 'null' WHEN event_time(x) IS NULL THEN 'invalid'
            WHEN substr(x, 21, 5) = '+0000' THEN 'utc' ELSE 'offset' END AS outcome,
       count(*) AS "rows"
FROM t GROUP BY ALL
