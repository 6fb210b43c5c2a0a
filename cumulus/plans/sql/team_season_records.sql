WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
t AS (SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won, pts_home AS pf, pts_away AS pa FROM g
      UNION ALL
      SELECT visitor_team_id, season, home_team_wins = 0, pts_away, pts_home FROM g)
SELECT team_id, season, COUNT(*) AS games, COUNT(*) FILTER (WHERE won) AS wins,
       COUNT(*) FILTER (WHERE NOT won) AS losses, CAST(SUM(pf) AS DOUBLE) AS points_for,
       CAST(SUM(pa) AS DOUBLE) AS points_against
FROM t GROUP BY team_id, season
