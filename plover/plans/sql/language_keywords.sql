WITH p AS (
  SELECT lang, list_distinct(flatten(list_transform(
           list_filter(string_split_regex(text, '[\t-\r\x{85}\p{Z}]'),
                       lambda x: NOT regexp_matches(x, '^([@#]|https?://)')),
           lambda x: list_transform(regexp_extract_all(x, '[\p{L}\p{M}]+'), lambda w: lower(w))))) AS words
  FROM raw_tweets WHERE text IS NOT NULL),
w AS (SELECT lang, unnest(words) AS word FROM p),
c AS (SELECT lang, word, count(*) AS posts FROM w GROUP BY ALL),
a AS (SELECT word, sum(posts) AS posts FROM c GROUP BY word),
l AS (SELECT lang, count(*) AS posts FROM p GROUP BY lang)
SELECT c.lang, c.word, c.posts, (c.posts / l.posts) / (a.posts / (SELECT count(*) FROM p)) AS lift
FROM c JOIN a USING (word) JOIN l ON c.lang IS NOT DISTINCT FROM l.lang
