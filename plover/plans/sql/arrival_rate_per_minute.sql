SELECT topic, date_trunc('minute', timezone('UTC', "timestamp")) AS minute_start, count(*) AS messages,
       CAST(coalesce(sum(coalesce(octet_length("value"), 0)), 0) AS BIGINT) AS value_bytes
FROM messages GROUP BY 1, 2
