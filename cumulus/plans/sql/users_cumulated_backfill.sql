WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
s AS (SELECT user_id,
             CAST(unnest(generate_series(first_day, DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS date
      FROM f)
SELECT s.user_id, s.date, list_sort(list(d.day)) AS dates_active
FROM s JOIN d ON d.user_id = s.user_id AND d.day <= s.date
GROUP BY s.user_id, s.date
