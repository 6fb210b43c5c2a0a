WITH f AS (SELECT player_name, MIN(season) AS first_season FROM player_seasons GROUP BY 1),
s AS (SELECT player_name, first_season, CAST(unnest(generate_series(first_season, 2022)) AS INT) AS season FROM f),
a AS (SELECT DISTINCT player_name, season FROM player_seasons)
SELECT s.player_name, s.season,
       CASE WHEN s.season = s.first_season THEN 'New'
            WHEN n.season IS NOT NULL AND p.season IS NOT NULL THEN 'Continued Playing'
            WHEN n.season IS NOT NULL THEN 'Returned from Retirement'
            WHEN p.season IS NOT NULL THEN 'Retired'
            ELSE 'Stayed Retired' END AS state
FROM s LEFT JOIN a n ON n.player_name = s.player_name AND n.season = s.season
       LEFT JOIN a p ON p.player_name = s.player_name AND p.season = s.season - 1
