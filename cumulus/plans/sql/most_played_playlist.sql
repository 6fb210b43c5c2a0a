SELECT playlist_id, COUNT(DISTINCT match_id) AS num_matches FROM matches GROUP BY 1
ORDER BY num_matches DESC, playlist_id LIMIT 1
