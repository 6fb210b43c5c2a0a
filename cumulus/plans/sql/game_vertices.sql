WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL)
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       MAP {'pts_home': CAST(CAST(pts_home AS BIGINT) AS VARCHAR), 'pts_away': CAST(CAST(pts_away AS BIGINT) AS VARCHAR),
            'winning_team': CAST(CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS VARCHAR)} AS properties
FROM g
