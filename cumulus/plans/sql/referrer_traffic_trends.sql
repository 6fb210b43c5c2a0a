WITH h AS (
  SELECT CASE WHEN referrer LIKE '%linkup%' THEN 'Linkup'
              WHEN referrer LIKE '%t.chirp%' OR referrer LIKE '%l.chirp%' THEN 'Chirp'
              WHEN referrer LIKE '%findly%' THEN 'Findly'
              WHEN referrer LIKE '%lernwerk%' THEN 'On Site'
              ELSE referrer END AS channel,
         url, CAST(event_time AS DATE) AS event_date
  FROM web_events w
  WHERE referrer IS NOT NULL AND EXISTS (SELECT 1 FROM devices d WHERE d.device_id = w.device_id)),
d AS (SELECT channel, url, event_date, COUNT(*) AS count FROM h GROUP BY ALL),
r AS (
  SELECT *,
    SUM(count) OVER (PARTITION BY channel, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_rolling,
    SUM(count) OVER (PARTITION BY channel, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS previous_week,
    count / SUM(count) OVER (PARTITION BY channel, url, date_trunc('month', event_date)) AS pct_of_month,
    count / SUM(count) OVER (PARTITION BY channel, url) AS pct_of_total,
    SUM(count) OVER (PARTITION BY channel, url) AS total
  FROM d)
SELECT channel, url, event_date, count, CAST(weekly_rolling AS BIGINT) AS weekly_rolling,
       CAST(previous_week AS BIGINT) AS previous_week, pct_of_month, pct_of_total
FROM r WHERE total > 500
