WITH cells AS (
    SELECT CAST(event_time AS DATE) AS event_date, unnest([
        {'c': 'url', 'v': url}, {'c': 'referrer', 'v': referrer}, {'c': 'user_id', 'v': CAST(user_id AS VARCHAR)},
        {'c': 'device_id', 'v': CAST(device_id AS VARCHAR)}, {'c': 'host', 'v': host},
        {'c': 'event_time', 'v': CAST(event_time AS VARCHAR)}]) AS cell
    FROM web_events),
found AS (
    SELECT CAST(event_time AS DATE) AS event_date, 'rows' AS metric, count(*) AS n FROM web_events GROUP BY 1
    UNION ALL
    SELECT event_date, 'nulls.' || cell.c, count(*) - count(cell.v) FROM cells GROUP BY 1, 2
    UNION ALL
    SELECT event_date, 'distinct.' || cell.c, count(DISTINCT cell.v) FROM cells GROUP BY 1, 2),
days AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM found),
filled AS (
    SELECT d.event_date, m.metric, coalesce(f.n, 0) AS metric_value
    FROM days d CROSS JOIN (SELECT DISTINCT metric FROM found) m LEFT JOIN found f ON f.event_date = d.event_date AND f.metric = m.metric),
expected AS (
    SELECT *, CASE WHEN event_date >= (SELECT min(event_date) FROM days) + 7 THEN avg(metric_value) OVER (
        PARTITION BY metric ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS expected
    FROM filled)
SELECT event_date, metric, metric_value, expected, coalesce(abs(metric_value - expected) > 0.5 * expected, FALSE) AS is_alert
FROM expected
