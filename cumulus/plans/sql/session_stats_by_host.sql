WITH p AS (SELECT try_cast(value AS JSON) AS j FROM raw_hits),
d AS (
  SELECT j->>'ip' AS ip, j->>'host' AS host,
         CASE WHEN regexp_full_match(j->>'event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
              THEN try_strptime(j->>'event_time', '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
e AS (SELECT * FROM d WHERE ip IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY ip, host ORDER BY ts) <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new_session
      FROM e),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g),
x AS (SELECT ip, host, sid, COUNT(*) AS n FROM s GROUP BY ip, host, sid)
SELECT host, COUNT(*) AS num_sessions, AVG(n)::DOUBLE AS avg_events FROM x GROUP BY host
UNION ALL
SELECT NULL, COUNT(*), AVG(n)::DOUBLE FROM x
