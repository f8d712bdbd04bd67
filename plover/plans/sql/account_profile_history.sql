WITH r AS (
  SELECT user_id, event_time("timestamp") AS t, arg_max({'u': username, 'f': followers, 'l': location}, id) AS p
  FROM analytics_data WHERE user_id IS NOT NULL AND event_time("timestamp") IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, row_number() OVER w = 1 OR p.u IS DISTINCT FROM lag(p.u) OVER w OR p.f IS DISTINCT FROM lag(p.f) OVER w
            OR p.l IS DISTINCT FROM lag(p.l) OVER w AS starts
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t))
SELECT user_id, t AS valid_from, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS valid_to,
       p.u AS username, p.f AS followers, p.l AS location
FROM c WHERE starts
