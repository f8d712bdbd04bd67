SELECT user_id, count(*) AS posts, CAST(sum(engagement) AS BIGINT) AS total_engagement,
       CASE WHEN sum(followers) FILTER (WHERE engagement IS NOT NULL AND followers IS NOT NULL) > 0
            THEN CAST(sum(engagement) FILTER (WHERE engagement IS NOT NULL AND followers IS NOT NULL) AS DOUBLE)
                 / sum(followers) FILTER (WHERE engagement IS NOT NULL AND followers IS NOT NULL) END AS engagement_per_follower
FROM analytics_data WHERE user_id IS NOT NULL GROUP BY user_id
