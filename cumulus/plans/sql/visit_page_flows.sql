WITH hits AS (
    SELECT DISTINCT user_id, host, event_time, split_part(url, '?', 1) AS page FROM web_events WHERE user_id IS NOT NULL),
near AS (
    SELECT user_id, host, page,
           lag(event_time) OVER w >= event_time - INTERVAL 5 MINUTE AS follows,
           lead(event_time) OVER w <= event_time + INTERVAL 5 MINUTE AS goes_on,
           lead(page) OVER w AS next_page
    FROM hits WINDOW w AS (PARTITION BY user_id, host ORDER BY event_time, page)),
moves AS (
    SELECT user_id, host, page AS from_page, CASE WHEN goes_on THEN next_page END AS to_page FROM near
    UNION ALL
    SELECT user_id, host, NULL, page FROM near WHERE follows IS NOT TRUE)
SELECT host, from_page, to_page, count(*) AS num_moves, count(DISTINCT user_id) AS num_users,
       count(*) / sum(count(*)) OVER (PARTITION BY host, from_page) AS share
FROM moves GROUP BY host, from_page, to_page
