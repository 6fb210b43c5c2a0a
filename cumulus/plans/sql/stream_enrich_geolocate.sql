WITH p AS (SELECT topic_partition, msg_offset, try_cast(value AS JSON) AS j FROM raw_hits),
d AS (
  SELECT topic_partition, msg_offset, j->>'ip' AS ip, j->>'referrer' AS referrer, j->>'host' AS host, j->>'url' AS url,
         CASE WHEN regexp_full_match(j->>'event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
              THEN try_strptime(j->>'event_time', '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_timestamp
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (SELECT *,
             CASE WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                   AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                   AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
                  THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                       + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
      FROM d)
SELECT v.topic_partition, v.msg_offset, v.ip, v.event_timestamp, v.referrer, v.host, v.url,
       CASE WHEN r.country_code IS NULL THEN '{}'
            ELSE to_json(struct_pack(country := r.country_code, state := COALESCE(r.region_name, ''), city := r.city_name)) END AS geodata
FROM v LEFT JOIN ip_ranges r ON v.n BETWEEN r.ip_from AND r.ip_to
