SELECT DATE '2023-02-01' AS month_start,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2023-02-01') AS num_hits_first_day,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2023-02-02') AS num_hits_second_day,
       COUNT(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2023-02-03') AS num_hits_third_day
FROM web_events
WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-02-01' AND DATE '2023-02-10'
