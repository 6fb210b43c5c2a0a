WITH h AS (
  SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
b AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, MAX(event_time) AS last_ts,
         MAX(event_time) FILTER (WHERE url = '/signup') AS target_ts
  FROM h GROUP BY 1, 2),
c AS (
  SELECT h.url, COUNT(*) AS num_hits,
         COUNT(*) FILTER (WHERE h.event_time < b.target_ts) AS num_converted
  FROM h JOIN b ON b.user_id = h.user_id AND b.day = CAST(h.event_time AS DATE)
  WHERE h.event_time < b.last_ts
  GROUP BY h.url)
SELECT url, num_hits, num_converted, num_converted / num_hits AS conversion_rate
FROM c WHERE num_hits > 100 AND num_converted > 0
