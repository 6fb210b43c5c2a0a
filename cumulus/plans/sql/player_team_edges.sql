WITH d AS (SELECT DISTINCT * FROM game_details), g AS (SELECT DISTINCT game_id, season FROM games)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       MAP {'num_games': CAST(COUNT(DISTINCT d.game_id) AS VARCHAR), 'first_season': CAST(MIN(season) AS VARCHAR),
            'last_season': CAST(MAX(season) AS VARCHAR)} AS properties
FROM d JOIN g ON g.game_id = d.game_id GROUP BY player_id, team_id
