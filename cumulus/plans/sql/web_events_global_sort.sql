SELECT url, referrer, user_id, device_id, host, event_time FROM web_events
ORDER BY event_time NULLS FIRST, host NULLS FIRST, url NULLS FIRST, user_id NULLS FIRST,
         device_id NULLS FIRST, referrer NULLS FIRST
