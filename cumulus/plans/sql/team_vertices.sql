WITH c AS (SELECT *, COUNT(*) AS n FROM teams GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY n DESC, nickname, arena, league_id, min_year, max_year,
                                   abbreviation, yearfounded, city, arenacapacity) AS rk FROM c)
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM r WHERE rk = 1
