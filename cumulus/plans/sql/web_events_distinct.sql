SELECT url, referrer, user_id, device_id, host, event_time, COUNT(*) AS n_copies
FROM web_events GROUP BY ALL
