WITH g AS (SELECT DISTINCT game_id, game_date_est FROM games),
d AS (SELECT DISTINCT * FROM game_details),
j AS (SELECT d.player_id, g.game_date_est, d.game_id, COALESCE(d.pts > 10, false) AS ok FROM d JOIN g ON g.game_id = d.game_id),
r AS (SELECT *, SUM(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id ROWS UNBOUNDED PRECEDING) AS run FROM j),
l AS (SELECT player_id, run, COUNT(*) FILTER (WHERE ok) AS len FROM r GROUP BY 1, 2)
SELECT player_id, CAST(MAX(len) AS INT) AS longest_streak FROM l GROUP BY player_id
