SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS value, COUNT(*) AS n_rows
FROM game_details WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G') GROUP BY start_position
UNION ALL
SELECT 'games', 'home_team_wins', CAST(home_team_wins AS VARCHAR), COUNT(*)
FROM games WHERE home_team_wins IS NOT NULL AND home_team_wins NOT IN (0, 1) GROUP BY home_team_wins
UNION ALL
SELECT 'match_details', 'did_win', CAST(did_win AS VARCHAR), COUNT(*)
FROM match_details WHERE did_win IS NULL OR did_win NOT IN (0, 1) GROUP BY did_win
UNION ALL
SELECT 'match_details', 'team_id', CAST(team_id AS VARCHAR), COUNT(*)
FROM match_details WHERE team_id IS NULL OR team_id NOT IN (0, 1) GROUP BY team_id
