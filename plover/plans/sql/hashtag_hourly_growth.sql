WITH h AS (
  SELECT hashtags, date_trunc('hour', event_time("timestamp")) AS hour_start, count(*) AS posts
  FROM processed_tweets WHERE event_time("timestamp") IS NOT NULL GROUP BY 1, 2)
SELECT a.hashtags, a.hour_start, a.posts, coalesce(b.posts, 0) AS previous_posts, a.posts - coalesce(b.posts, 0) AS change
FROM h a LEFT JOIN h b ON a.hashtags IS NOT DISTINCT FROM b.hashtags AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
