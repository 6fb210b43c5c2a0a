WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
d AS (SELECT DISTINCT * FROM game_details),
j AS (SELECT d.player_id, d.team_id, d.pts, g.season, g.game_id,
             (d.team_id = g.home_team_id AND g.home_team_wins = 1) OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) AS won
      FROM d JOIN g ON g.game_id = d.game_id)
SELECT 'player__team' AS aggregation_level, player_id, team_id, CAST(NULL AS INT) AS season,
       CAST(SUM(COALESCE(pts, 0)) AS DOUBLE) AS total_points, CAST(NULL AS BIGINT) AS games_won
FROM j GROUP BY player_id, team_id
UNION ALL
SELECT 'player__season', player_id, NULL, season, CAST(SUM(COALESCE(pts, 0)) AS DOUBLE), NULL FROM j GROUP BY player_id, season
UNION ALL
SELECT 'team', NULL, team_id, NULL, NULL, COUNT(DISTINCT CASE WHEN won THEN game_id END) FROM j GROUP BY team_id
