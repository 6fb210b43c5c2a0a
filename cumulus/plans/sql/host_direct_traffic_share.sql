SELECT host, CAST(event_time AS DATE) AS day, COUNT(*) AS hits,
       COUNT(*) FILTER (WHERE referrer IS NULL) AS direct_hits,
       (COUNT(*) FILTER (WHERE referrer IS NULL)) / COUNT(*) AS direct_share
FROM web_events GROUP BY 1, 2
