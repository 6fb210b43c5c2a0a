WITH d AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, COUNT(*) AS n
  FROM web_events
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-02-01' AND DATE '2023-02-10'
  GROUP BY ALL),
u AS (SELECT user_id, MIN(day) AS first_found_date FROM d GROUP BY 1),
s AS (SELECT user_id, first_found_date, CAST(unnest(generate_series(DATE '2023-02-01', DATE '2023-02-10', INTERVAL 1 DAY)) AS DATE) AS day FROM u)
SELECT s.user_id, DATE '2023-02-01' AS month_start, list(d.n ORDER BY s.day) AS hit_array,
       s.first_found_date, DATE '2023-02-10' AS date_partition
FROM s LEFT JOIN d ON d.user_id = s.user_id AND d.day = s.day
GROUP BY s.user_id, s.first_found_date
