WITH h AS (
  SELECT DISTINCT w.user_id, d.browser_type, CAST(w.event_time AS DATE) AS day
  FROM web_events w JOIN devices d ON d.device_id = w.device_id
  WHERE w.user_id IS NOT NULL AND w.device_id IS NOT NULL AND d.browser_type IS NOT NULL
    AND CAST(w.event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'),
b AS (SELECT user_id, browser_type, list_sort(list(day)) AS days FROM h GROUP BY ALL)
SELECT user_id, DATE '2023-03-31' AS date,
       map_from_entries(list(struct_pack(k := browser_type, v := days))) AS device_activity_datelist
FROM b GROUP BY user_id
