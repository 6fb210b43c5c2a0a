WITH g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
t AS (SELECT game_id, game_date_est, home_team_id AS team_id, CAST(home_team_wins = 1 AS INT) AS won FROM g
      UNION ALL
      SELECT game_id, game_date_est, visitor_team_id, CAST(home_team_wins = 0 AS INT) FROM g),
w AS (SELECT team_id, SUM(won) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s FROM t)
SELECT team_id, CAST(MAX(s) AS BIGINT) AS max_wins_90 FROM w GROUP BY team_id
