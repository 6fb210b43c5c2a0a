WITH a AS (SELECT DISTINCT device_id, os_type, device_type, browser_type FROM devices),
j AS (
  SELECT COALESCE(a.os_type, 'unknown') AS os_type, COALESCE(a.device_type, 'unknown') AS device_type,
         COALESCE(a.browser_type, 'unknown') AS browser_type
  FROM web_events w JOIN a ON a.device_id = w.device_id)
SELECT 'os_type__device_type__browser_type' AS aggregation_level, os_type, device_type, browser_type,
       COUNT(*) AS number_of_hits FROM j GROUP BY ALL
UNION ALL
SELECT 'os_type', os_type, '(overall)', '(overall)', COUNT(*) FROM j GROUP BY os_type
UNION ALL
SELECT 'device_type', '(overall)', device_type, '(overall)', COUNT(*) FROM j GROUP BY device_type
UNION ALL
SELECT 'browser_type', '(overall)', '(overall)', browser_type, COUNT(*) FROM j GROUP BY browser_type
