SELECT 'player_seasons' AS table_name, COALESCE(player_name, '') || '|' || COALESCE(CAST(season AS VARCHAR), '') AS key_text,
       COUNT(*) AS n_rows, bool_or(player_name IS NULL OR season IS NULL) AS has_null
FROM player_seasons GROUP BY player_name, season HAVING COUNT(*) > 1 OR bool_or(player_name IS NULL OR season IS NULL)
UNION ALL
SELECT 'games', COALESCE(CAST(game_id AS VARCHAR), ''), COUNT(*), bool_or(game_id IS NULL)
FROM games GROUP BY game_id HAVING COUNT(*) > 1 OR bool_or(game_id IS NULL)
UNION ALL
SELECT 'actor_films', COALESCE(actorid, '') || '|' || COALESCE(filmid, ''), COUNT(*), bool_or(actorid IS NULL OR filmid IS NULL)
FROM actor_films GROUP BY actorid, filmid HAVING COUNT(*) > 1 OR bool_or(actorid IS NULL OR filmid IS NULL)
UNION ALL
SELECT 'matches', COALESCE(match_id, ''), COUNT(*), bool_or(match_id IS NULL)
FROM matches GROUP BY match_id HAVING COUNT(*) > 1 OR bool_or(match_id IS NULL)
UNION ALL
SELECT 'teams', COALESCE(CAST(team_id AS VARCHAR), ''), COUNT(*), bool_or(team_id IS NULL)
FROM teams GROUP BY team_id HAVING COUNT(*) > 1 OR bool_or(team_id IS NULL)
