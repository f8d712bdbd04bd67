WITH m AS (
  SELECT id_str, unnest(regexp_extract_all(text, '(?:^|\s)@([A-Za-z0-9_]+)', 1)) AS name
  FROM raw_tweets WHERE text IS NOT NULL)
SELECT lower(name) AS name, count(*) AS mentions, count(DISTINCT id_str) AS posts FROM m GROUP BY 1
