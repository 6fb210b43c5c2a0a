WITH f AS (SELECT player_name, MIN(season) AS first_season FROM player_seasons GROUP BY 1),
s AS (SELECT player_name, CAST(unnest(generate_series(first_season, 2022)) AS INT) AS current_season FROM f),
j AS (SELECT s.current_season, p.*
      FROM s JOIN player_seasons p ON p.player_name = s.player_name AND p.season <= s.current_season),
a AS (
  SELECT player_name, current_season,
         arg_min(height, season) FILTER (WHERE height IS NOT NULL) AS height,
         arg_min(college, season) FILTER (WHERE college IS NOT NULL) AS college,
         arg_min(country, season) FILTER (WHERE country IS NOT NULL) AS country,
         arg_min(draft_year, season) FILTER (WHERE draft_year IS NOT NULL) AS draft_year,
         arg_min(draft_round, season) FILTER (WHERE draft_round IS NOT NULL) AS draft_round,
         arg_min(draft_number, season) FILTER (WHERE draft_number IS NOT NULL) AS draft_number,
         list(struct_pack(season := season, pts := pts, ast := ast, reb := reb, weight := weight) ORDER BY season) AS seasons,
         MAX(season) AS last_season
  FROM j GROUP BY 1, 2)
SELECT a.player_name, a.height, a.college, a.country, a.draft_year, a.draft_round, a.draft_number, a.seasons,
       CASE WHEN l.pts > 20 THEN 'star' WHEN l.pts > 15 THEN 'good' WHEN l.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(a.current_season - a.last_season AS INT) AS years_since_last_active,
       a.last_season = a.current_season AS is_active, a.current_season
FROM a JOIN player_seasons l ON l.player_name = a.player_name AND l.season = a.last_season
