WITH d AS (SELECT DISTINCT * FROM game_details)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       MAP {'start_position': start_position, 'pts': CAST(CAST(pts AS BIGINT) AS VARCHAR),
            'team_id': CAST(team_id AS VARCHAR), 'team_abbreviation': team_abbreviation} AS properties
FROM d
