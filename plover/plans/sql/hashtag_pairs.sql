WITH d AS (
  SELECT row_number() OVER () AS doc, id_str,
         list_distinct(list_filter(hashtags, lambda t: t IS NOT NULL AND t <> '')) AS tags
  FROM tweets WHERE id_str IS NOT NULL),
t AS (SELECT doc, id_str, unnest(tags) AS tag FROM d)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id_str) AS posts
FROM t a JOIN t b ON a.doc = b.doc AND a.tag < b.tag
GROUP BY 1, 2
