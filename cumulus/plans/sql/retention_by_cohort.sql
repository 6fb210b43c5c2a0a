WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
s AS (SELECT user_id, first_day,
             CAST(unnest(generate_series(first_day, DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS date
      FROM f)
SELECT CAST(date_trunc('week', s.first_day) AS DATE) AS cohort_week,
       CAST(s.date - s.first_day AS INT) AS days_since_first_active, COUNT(*) AS num_users,
       AVG(CASE WHEN d.user_id IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_active
FROM s LEFT JOIN d ON d.user_id = s.user_id AND d.day = s.date
GROUP BY 1, 2
