SELECT CASE WHEN followers IS NULL THEN 'unknown' WHEN followers < 1000 THEN 'under_1k'
            WHEN followers < 10000 THEN '1k_10k' WHEN followers < 100000 THEN '10k_100k'
            WHEN followers < 1000000 THEN '100k_1m' ELSE '1m_plus' END AS tier,
       count(*) AS "rows", count(DISTINCT user_id) AS users,
       CAST(sum(engagement) AS DOUBLE) / count(engagement) AS avg_engagement
FROM analytics_data GROUP BY 1
