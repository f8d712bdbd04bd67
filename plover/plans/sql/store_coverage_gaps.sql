SELECT coalesce(r.id_str, p.tweet_id) AS post_id, r.id_str IS NOT NULL AS in_raw, p.tweet_id IS NOT NULL AS in_processed
FROM (SELECT DISTINCT id_str FROM raw_tweets) r
FULL OUTER JOIN (SELECT DISTINCT tweet_id FROM processed_tweets) p ON r.id_str = p.tweet_id
WHERE r.id_str IS NULL OR p.tweet_id IS NULL
