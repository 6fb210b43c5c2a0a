WITH s AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2023-02-10', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.day, COUNT(w.event_time) AS total_hits
FROM s LEFT JOIN web_events w ON CAST(w.event_time AS DATE) = s.day AND w.user_id IS NOT NULL
GROUP BY s.day
