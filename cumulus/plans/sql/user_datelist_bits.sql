WITH d AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31')
SELECT user_id, DATE '2023-03-31' AS date,
       CAST(COALESCE(SUM(CASE WHEN DATE '2023-03-31' - day BETWEEN 0 AND 31
                               THEN CAST(1 AS BIGINT) << (31 - (DATE '2023-03-31' - day)) END), 0) AS BIGINT)
         AS datelist_int
FROM d GROUP BY user_id
