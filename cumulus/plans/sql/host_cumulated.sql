SELECT host, DATE '2023-03-31' AS date,
       list_sort(list(DISTINCT CAST(event_time AS DATE))) AS host_activity_datelist
FROM web_events
WHERE CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY host
