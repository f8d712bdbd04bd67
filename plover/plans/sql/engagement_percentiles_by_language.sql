WITH v AS (
  SELECT "language", engagement, row_number() OVER (PARTITION BY "language" ORDER BY engagement) AS pos,
         count(*) OVER (PARTITION BY "language") AS n
  FROM analytics_data WHERE engagement IS NOT NULL)
SELECT "language", any_value(n) AS n,
       min(engagement) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50,
       min(engagement) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90,
       min(engagement) FILTER (WHERE pos >= ceil(0.99 * n)) AS p99
FROM v GROUP BY "language"
