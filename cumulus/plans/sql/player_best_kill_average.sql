WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT trim(player_gamertag) AS player_gamertag, AVG(player_total_kills)::DOUBLE AS avg_kills, COUNT(*) AS num_matches
FROM d WHERE player_total_kills IS NOT NULL GROUP BY 1
ORDER BY avg_kills DESC, player_gamertag COLLATE "binary" LIMIT 1
