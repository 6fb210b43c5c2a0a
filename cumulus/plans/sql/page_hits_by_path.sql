SELECT lower(trim(host)) AS host, split_part(url, '?', 1) AS path,
       COUNT(*) AS hits, COUNT(DISTINCT user_id) AS users
FROM web_events GROUP BY 1, 2
