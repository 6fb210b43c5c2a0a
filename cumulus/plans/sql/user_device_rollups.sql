WITH h AS (SELECT * FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
p AS (SELECT user_id, device_id, COUNT(*) AS hits FROM h GROUP BY ALL)
SELECT p.user_id, SUM(hits) AS total_hits, MAX(hits) AS max_device_hits,
       list_sort(list(device_id)) AS devices,
       (SELECT COUNT(DISTINCT host) FROM h WHERE h.user_id = p.user_id) AS distinct_hosts
FROM p GROUP BY p.user_id
