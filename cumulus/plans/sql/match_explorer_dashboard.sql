WITH done AS (
    SELECT DISTINCT match_id, strftime(completion_date, '%Y-%m') AS month, coalesce(game_mode, 'unknown') AS game_mode,
           coalesce(playlist_id, 'unknown') AS playlist_id, coalesce(mapid, 'unknown') AS mapid
    FROM matches WHERE completion_date IS NOT NULL),
kills AS (SELECT match_id, sum(player_total_kills) AS n FROM (SELECT DISTINCT * FROM match_details) GROUP BY 1),
medals AS (SELECT match_id, sum("count") AS n FROM (SELECT DISTINCT * FROM medal_awards) GROUP BY 1),
views AS (
    SELECT match_id, unnest([month, '(overall)']) AS month, game_mode, playlist_id, mapid FROM done),
views2 AS (SELECT match_id, month, unnest([game_mode, '(overall)']) AS game_mode, playlist_id, mapid FROM views),
views3 AS (SELECT match_id, month, game_mode, unnest([playlist_id, '(overall)']) AS playlist_id, mapid FROM views2),
views4 AS (SELECT match_id, month, game_mode, playlist_id, unnest([mapid, '(overall)']) AS mapid FROM views3),
players AS (
    SELECT month, game_mode, playlist_id, mapid, count(DISTINCT trim(player_gamertag)) AS n
    FROM views4 JOIN match_details USING (match_id) GROUP BY ALL),
totals AS (
    SELECT month, game_mode, playlist_id, mapid, count(DISTINCT match_id) AS num_matches,
           coalesce(sum(kills.n), 0) AS total_kills, coalesce(sum(medals.n), 0) AS total_medals
    FROM views4 LEFT JOIN kills USING (match_id) LEFT JOIN medals USING (match_id)
    GROUP BY ALL)
SELECT month, game_mode, playlist_id, mapid, num_matches, coalesce(players.n, 0) AS num_players, total_kills, total_medals
FROM totals LEFT JOIN players USING (month, game_mode, playlist_id, mapid)
