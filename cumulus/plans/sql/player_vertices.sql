WITH d AS (SELECT DISTINCT * FROM game_details)
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       MAP {'player_name': MIN(player_name), 'number_of_games': CAST(COUNT(DISTINCT game_id) AS VARCHAR),
            'total_points': CAST(CAST(SUM(COALESCE(pts, 0)) AS BIGINT) AS VARCHAR)} AS properties
FROM d GROUP BY player_id
