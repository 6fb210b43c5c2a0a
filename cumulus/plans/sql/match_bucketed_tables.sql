WITH m AS (SELECT DISTINCT * FROM matches),
d AS (SELECT DISTINCT * FROM match_details),
a AS (SELECT match_id, trim(player_gamertag) AS player_gamertag, SUM(count) AS medals
      FROM (SELECT DISTINCT * FROM medal_awards) GROUP BY 1, 2)
SELECT d.match_id, trim(d.player_gamertag) AS player_gamertag, m.mapid, m.playlist_id, d.player_total_kills,
       d.player_total_deaths, CAST(COALESCE(a.medals, 0) AS BIGINT) AS medals
FROM d JOIN m ON m.match_id = d.match_id
LEFT JOIN a ON a.match_id = d.match_id AND a.player_gamertag = trim(d.player_gamertag)
