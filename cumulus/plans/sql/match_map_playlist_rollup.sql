WITH m AS (SELECT DISTINCT * FROM matches),
d AS (SELECT DISTINCT * FROM match_details),
a AS (SELECT match_id, trim(player_gamertag) AS player_gamertag, SUM(count) AS medals
      FROM (SELECT DISTINCT * FROM medal_awards) GROUP BY 1, 2),
r AS (SELECT d.match_id, m.mapid, m.playlist_id, d.player_total_kills, COALESCE(a.medals, 0) AS medals
      FROM d JOIN m ON m.match_id = d.match_id
      LEFT JOIN a ON a.match_id = d.match_id AND a.player_gamertag = trim(d.player_gamertag))
SELECT mapid, playlist_id, COUNT(DISTINCT match_id) AS num_matches, COUNT(*) AS appearances,
       CAST(COALESCE(SUM(player_total_kills), 0) AS BIGINT) AS total_kills, CAST(COALESCE(SUM(medals), 0) AS BIGINT) AS total_medals
FROM r GROUP BY mapid, playlist_id
