WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
s AS (SELECT user_id, first_day,
             CAST(unnest(generate_series(first_day, DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS date
      FROM f),
a AS (
  SELECT s.user_id, s.date, s.first_day,
         list_sort(list(d.day)) AS dates_active,
         MAX(d.day) AS last_day,
         MAX(d.day) FILTER (WHERE d.day < s.date) AS prev_day,
         bool_or(d.day = s.date) AS active
  FROM s JOIN d ON d.user_id = s.user_id AND d.day <= s.date
  GROUP BY s.user_id, s.date, s.first_day),
g AS (SELECT *, date - prev_day AS g FROM a)
SELECT user_id, date, first_day AS first_active_date, last_day AS last_active_date,
       CASE WHEN active AND prev_day IS NULL THEN 'New'
            WHEN active AND g = 1 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            WHEN date - last_day = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
       CASE WHEN active AND prev_day IS NULL THEN 'New'
            WHEN active AND g <= 7 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            WHEN date - last_day <= 7 THEN 'Retained'
            WHEN date - last_day = 8 THEN 'Churned'
            ELSE 'Stale' END AS weekly_active_state,
       dates_active
FROM g
