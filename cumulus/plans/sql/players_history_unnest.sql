SELECT player_name, season, pts, ast, reb, weight FROM player_seasons WHERE season <= 2022
