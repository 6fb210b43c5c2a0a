WITH d AS (
  SELECT host, CAST(event_time AS DATE) AS day, COUNT(*) AS hits, COUNT(DISTINCT user_id) AS visitors
  FROM web_events
  WHERE CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
  GROUP BY ALL),
hm AS (SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month_start FROM d),
s AS (SELECT host, month_start,
             CAST(unnest(generate_series(month_start, CAST(last_day(month_start) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM hm)
SELECT s.host, s.month_start, list(COALESCE(d.hits, 0) ORDER BY s.day) AS hit_array,
       list(COALESCE(d.visitors, 0) ORDER BY s.day) AS unique_visitors
FROM s LEFT JOIN d ON d.host = s.host AND d.day = s.day
GROUP BY s.host, s.month_start
