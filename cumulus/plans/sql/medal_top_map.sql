WITH a AS (SELECT DISTINCT * FROM medal_awards),
m AS (SELECT DISTINCT match_id, mapid FROM matches WHERE mapid IS NOT NULL),
t AS (SELECT medal_id FROM a GROUP BY medal_id ORDER BY SUM(count) DESC, medal_id LIMIT 1)
SELECT t.medal_id, m.mapid, CAST(SUM(a.count) AS BIGINT) AS medal_count
FROM a JOIN t ON t.medal_id = a.medal_id JOIN m ON m.match_id = a.match_id
GROUP BY t.medal_id, m.mapid ORDER BY medal_count DESC, m.mapid LIMIT 1
