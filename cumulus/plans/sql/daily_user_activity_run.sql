WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
k AS (SELECT user_id, DATE '2023-03-31' - day AS k FROM d)
SELECT user_id,
       COUNT(*) FILTER (WHERE k BETWEEN 0 AND 31) > 0 AS is_monthly_active,
       CAST(COUNT(*) FILTER (WHERE k BETWEEN 0 AND 31) AS INT) AS l32,
       COUNT(*) FILTER (WHERE k BETWEEN 0 AND 6) > 0 AS is_weekly_active,
       CAST(COUNT(*) FILTER (WHERE k BETWEEN 0 AND 6) AS INT) AS l7,
       COUNT(*) FILTER (WHERE k BETWEEN 7 AND 13) > 0 AS is_active_previous_week
FROM k GROUP BY user_id
