WITH d AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, COUNT(*) AS hits
  FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
s AS (SELECT user_id,
             CAST(unnest(generate_series(first_day, DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM f WHERE first_day <= DATE '2023-03-31')
SELECT s.user_id, s.day, d.hits IS NOT NULL AS is_active, COALESCE(d.hits, 0) AS hits
FROM s LEFT JOIN d ON d.user_id = s.user_id AND d.day = s.day
