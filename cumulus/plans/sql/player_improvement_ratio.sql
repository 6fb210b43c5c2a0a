WITH b AS (SELECT player_name, MIN(season) AS f, MAX(season) AS l FROM player_seasons WHERE season <= 2022 GROUP BY 1)
SELECT b.player_name,
       CAST(pl.pts AS DOUBLE) / CASE WHEN CAST(pf.pts AS DOUBLE) = 0 THEN 1.0 ELSE CAST(pf.pts AS DOUBLE) END AS improvement
FROM b JOIN player_seasons pf ON pf.player_name = b.player_name AND pf.season = b.f
       JOIN player_seasons pl ON pl.player_name = b.player_name AND pl.season = b.l
