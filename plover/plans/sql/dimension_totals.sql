SELECT (SELECT count(*) FROM (SELECT DISTINCT username FROM analytics_data)) AS total_users,
       (SELECT count(*) FROM (SELECT DISTINCT "language" FROM analytics_data)) AS total_languages,
       (SELECT count(*) FROM (SELECT DISTINCT location FROM analytics_data)) AS total_locations
