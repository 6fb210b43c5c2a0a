SELECT user_id, DATE '2023-03-31' AS date,
       list_sort(list(DISTINCT CAST(event_time AS DATE))) AS dates_active
FROM web_events
WHERE user_id IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY user_id
