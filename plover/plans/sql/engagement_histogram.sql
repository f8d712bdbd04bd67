SELECT CASE WHEN engagement = 0 THEN 0 WHEN engagement < 0 THEN -1
            ELSE CAST(pow(10, length(CAST(engagement AS VARCHAR)) - 1) AS BIGINT) END AS bucket_low,
       count(*) AS "rows", CAST(sum(engagement) AS BIGINT) AS total_engagement
FROM analytics_data WHERE engagement IS NOT NULL GROUP BY 1
