WITH t AS (SELECT event_time("timestamp") AS et FROM analytics_data)
SELECT 'batch' AS mode, count(*) AS tweet_count, min(et) AS start_time, max(et) AS end_time FROM t
UNION ALL
SELECT 'streaming', count(*), min(et), max(et) FROM t WHERE et >= TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1 HOUR
