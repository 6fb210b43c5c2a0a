WITH g AS (SELECT DISTINCT game_id, season FROM games),
d AS (SELECT DISTINCT * FROM game_details),
s AS (SELECT d.player_id, g.season,
             CASE WHEN regexp_full_match(d.min, '[0-9]{1,2}:[0-9]{2}')
                    THEN CAST(split_part(d.min, ':', 1) AS BIGINT) * 60 + CAST(split_part(d.min, ':', 2) AS BIGINT)
                  WHEN regexp_full_match(d.min, '[0-9]+') THEN CAST(d.min AS BIGINT) * 60 END AS secs
      FROM d JOIN g ON g.game_id = d.game_id)
SELECT player_id, season, COUNT(secs) AS games_played, CAST(COALESCE(SUM(secs), 0) AS BIGINT) AS seconds_played,
       CASE WHEN COUNT(secs) > 0 THEN COALESCE(SUM(secs), 0) / 60.0 / COUNT(secs) END::DOUBLE AS minutes_per_game
FROM s GROUP BY player_id, season
