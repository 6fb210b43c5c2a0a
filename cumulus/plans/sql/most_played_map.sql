SELECT mapid, COUNT(DISTINCT match_id) AS num_matches FROM matches WHERE mapid IS NOT NULL GROUP BY 1
ORDER BY num_matches DESC, mapid LIMIT 1
