SELECT CAST(event_time(created_at) AS DATE) AS event_date, count(*) AS "rows" FROM raw_tweets GROUP BY 1
