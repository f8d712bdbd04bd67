WITH t AS (SELECT event_time("timestamp") AS et FROM analytics_data),
m AS (
  SELECT 'batch' AS mode, count(*) AS tweet_count, min(et) AS start_time, max(et) AS end_time FROM t
  UNION ALL
  SELECT 'streaming', count(*), min(et), max(et) FROM t
  WHERE et >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR)
SELECT mode, tweet_count, start_time, end_time,
       coalesce(CAST(epoch(end_time) - epoch(start_time) AS BIGINT), 0) AS span_seconds,
       CASE WHEN tweet_count > 0 AND coalesce(epoch(end_time) - epoch(start_time), 0) > 0
            THEN tweet_count / (epoch(end_time) - epoch(start_time)) END AS tweets_per_second
FROM m
