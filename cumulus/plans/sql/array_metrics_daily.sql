WITH s AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-20', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT 'site_hits' AS metric_name, s.day AS metric_date, CAST(COUNT(w.event_time) AS DOUBLE) AS total
FROM s LEFT JOIN web_events w ON CAST(w.event_time AS DATE) = s.day AND w.user_id IS NOT NULL
GROUP BY s.day
