SELECT 'site_hits' AS metric_name, 20 AS array_length, COUNT(DISTINCT user_id) AS n_rows
FROM web_events
WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-20'
