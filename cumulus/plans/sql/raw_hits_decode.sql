WITH p AS (
  SELECT topic_partition, msg_offset, value, try_cast(value AS JSON) AS j
  FROM raw_hits)
SELECT topic_partition, msg_offset,
       j->>'url' AS url, j->>'referrer' AS referrer, j->>'user_agent' AS user_agent, j->>'host' AS host,
       j->>'ip' AS ip, j->>'headers' AS headers, j->>'event_time' AS event_time,
       CASE WHEN regexp_full_match(j->>'event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
            THEN try_strptime(j->>'event_time', '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
