WITH d AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, COUNT(*) AS n
  FROM web_events
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-20'
  GROUP BY ALL),
u AS (SELECT DISTINCT user_id FROM d),
s AS (SELECT user_id, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-20', INTERVAL 1 DAY)) AS DATE) AS day FROM u)
SELECT s.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(d.n, 0) AS FLOAT) ORDER BY s.day) AS metric_array
FROM s LEFT JOIN d ON d.user_id = s.user_id AND d.day = s.day
GROUP BY s.user_id
