WITH d AS (SELECT *, COUNT(*) AS n FROM game_details GROUP BY ALL)
SELECT game_id, player_id, SUM(n) AS n_rows, COUNT(*) AS n_distinct
FROM d GROUP BY game_id, player_id
HAVING SUM(n) > 1 OR game_id IS NULL OR player_id IS NULL
