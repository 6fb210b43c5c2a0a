SELECT user_id, CAST(event_time AS DATE) AS activity_date, COUNT(*) AS hits
FROM web_events
WHERE user_id IS NOT NULL
GROUP BY ALL
