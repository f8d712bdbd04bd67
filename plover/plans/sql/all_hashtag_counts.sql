WITH d AS (
  SELECT id_str, list_distinct(list_filter(hashtags, lambda t: t IS NOT NULL AND t <> '')) AS tags
  FROM tweets WHERE id_str IS NOT NULL)
SELECT tag, count(DISTINCT id_str) AS posts, count(*) AS documents
FROM (SELECT id_str, unnest(tags) AS tag FROM d) GROUP BY tag
