WITH d AS (SELECT DISTINCT game_id, player_id, team_id, pts FROM game_details),
p AS (SELECT a.player_id AS s, b.player_id AS o,
             CASE WHEN a.team_id IS NOT DISTINCT FROM b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
             a.game_id, COALESCE(a.pts, 0) AS sp, COALESCE(b.pts, 0) AS op
      FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id > b.player_id)
SELECT CAST(s AS VARCHAR) AS subject_identifier, 'player' AS subject_type, CAST(o AS VARCHAR) AS object_identifier,
       'player' AS object_type, edge_type,
       MAP {'num_games': CAST(COUNT(DISTINCT game_id) AS VARCHAR), 'subject_points': CAST(CAST(SUM(sp) AS BIGINT) AS VARCHAR),
            'object_points': CAST(CAST(SUM(op) AS BIGINT) AS VARCHAR)} AS properties
FROM p GROUP BY s, o, edge_type
