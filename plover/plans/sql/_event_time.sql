-- Post time text to a UTC timestamp: 'Www Mmm dd HH:mm:ss +hhmm yyyy', two-digit day.
CREATE OR REPLACE MACRO event_time(t) AS
  CASE WHEN regexp_full_match(t, '[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
       THEN timezone('UTC', try_strptime(substr(t, 5), '%b %d %H:%M:%S %z %Y')) END;
