WITH d AS (SELECT host, CAST(event_time AS DATE) AS day, COUNT(*) AS hits FROM web_events GROUP BY ALL)
SELECT a.host, a.day, a.hits,
       (SELECT COALESCE(SUM(b.hits), 0) FROM d b WHERE b.host = a.host AND b.day BETWEEN a.day - 6 AND a.day) AS week_hits,
       (SELECT COALESCE(SUM(b.hits), 0) FROM d b WHERE b.host = a.host AND b.day BETWEEN a.day - 13 AND a.day - 7) AS prior_week_hits
FROM d a
