WITH p AS (SELECT try_cast(value AS JSON) AS j FROM raw_hits),
i AS (SELECT DISTINCT j->>'ip' AS ip FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'ip' IS NOT NULL),
v AS (SELECT ip,
             CASE WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                   AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                   AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
                  THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                       + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
      FROM i)
SELECT v.ip, r.country_code AS country, CASE WHEN r.country_code IS NOT NULL THEN COALESCE(r.region_name, '') END AS state,
       r.city_name AS city,
       CASE WHEN r.country_code IS NULL THEN '{}'
            ELSE to_json(struct_pack(country := r.country_code, state := COALESCE(r.region_name, ''), city := r.city_name)) END AS geodata
FROM v LEFT JOIN ip_ranges r ON v.n BETWEEN r.ip_from AND r.ip_to
