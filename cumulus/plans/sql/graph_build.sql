WITH c AS (SELECT *, COUNT(*) AS n FROM teams GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY n DESC, nickname, arena, league_id, min_year, max_year,
                                   abbreviation, yearfounded, city, arenacapacity) AS rk FROM c),
d AS (SELECT DISTINCT * FROM game_details),
g AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL)
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM r WHERE rk = 1
UNION ALL
SELECT CAST(player_id AS VARCHAR), 'player',
       MAP {'player_name': MIN(player_name), 'number_of_games': CAST(COUNT(DISTINCT game_id) AS VARCHAR),
            'total_points': CAST(CAST(SUM(COALESCE(pts, 0)) AS BIGINT) AS VARCHAR)}
FROM d GROUP BY player_id
UNION ALL
SELECT CAST(game_id AS VARCHAR), 'game',
       MAP {'pts_home': CAST(CAST(pts_home AS BIGINT) AS VARCHAR), 'pts_away': CAST(CAST(pts_away AS BIGINT) AS VARCHAR),
            'winning_team': CAST(CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS VARCHAR)}
FROM g
