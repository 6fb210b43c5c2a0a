WITH a AS (SELECT DISTINCT device_id, browser_type, os_type, device_type FROM devices WHERE device_id IS NOT NULL)
SELECT w.user_id, w.device_id, w.host, w.url, w.event_time, COALESCE(w.referrer, 'unknown') AS referrer,
       upper(a.browser_type) AS browser_type, a.os_type, a.device_type
FROM web_events w LEFT JOIN a ON a.device_id = w.device_id
WHERE w.user_id IS NOT NULL AND w.device_id IS NOT NULL
