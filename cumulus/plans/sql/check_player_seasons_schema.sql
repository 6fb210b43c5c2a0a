SELECT 'player_name' AS column_name, true AS required, COUNT(*) FILTER (WHERE player_name IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT true OR COUNT(*) FILTER (WHERE player_name IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'age' AS column_name, false AS required, COUNT(*) FILTER (WHERE age IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE age IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'height' AS column_name, false AS required, COUNT(*) FILTER (WHERE height IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE height IS NOT NULL AND NOT regexp_matches(trim(CAST(height AS VARCHAR)), '^[0-9]+-[0-9]+$')) AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE height IS NULL) = 0) AND COUNT(*) FILTER (WHERE height IS NOT NULL AND NOT regexp_matches(trim(CAST(height AS VARCHAR)), '^[0-9]+-[0-9]+$')) = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'weight' AS column_name, false AS required, COUNT(*) FILTER (WHERE weight IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE weight IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'college' AS column_name, false AS required, COUNT(*) FILTER (WHERE college IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE college IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'country' AS column_name, false AS required, COUNT(*) FILTER (WHERE country IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE country IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'draft_year' AS column_name, false AS required, COUNT(*) FILTER (WHERE draft_year IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE draft_year IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_year AS VARCHAR)), '^[+-]?[0-9]+$')) AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE draft_year IS NULL) = 0) AND COUNT(*) FILTER (WHERE draft_year IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_year AS VARCHAR)), '^[+-]?[0-9]+$')) = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'draft_round' AS column_name, false AS required, COUNT(*) FILTER (WHERE draft_round IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE draft_round IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_round AS VARCHAR)), '^[+-]?[0-9]+$')) AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE draft_round IS NULL) = 0) AND COUNT(*) FILTER (WHERE draft_round IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_round AS VARCHAR)), '^[+-]?[0-9]+$')) = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'draft_number' AS column_name, false AS required, COUNT(*) FILTER (WHERE draft_number IS NULL) AS null_count, CAST(COUNT(*) FILTER (WHERE draft_number IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_number AS VARCHAR)), '^[+-]?[0-9]+$')) AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE draft_number IS NULL) = 0) AND COUNT(*) FILTER (WHERE draft_number IS NOT NULL AND NOT regexp_matches(trim(CAST(draft_number AS VARCHAR)), '^[+-]?[0-9]+$')) = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'gp' AS column_name, false AS required, COUNT(*) FILTER (WHERE gp IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE gp IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'pts' AS column_name, false AS required, COUNT(*) FILTER (WHERE pts IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE pts IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'reb' AS column_name, false AS required, COUNT(*) FILTER (WHERE reb IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE reb IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'ast' AS column_name, false AS required, COUNT(*) FILTER (WHERE ast IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE ast IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'netrtg' AS column_name, false AS required, COUNT(*) FILTER (WHERE netrtg IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE netrtg IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'oreb_pct' AS column_name, false AS required, COUNT(*) FILTER (WHERE oreb_pct IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE oreb_pct IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'dreb_pct' AS column_name, false AS required, COUNT(*) FILTER (WHERE dreb_pct IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE dreb_pct IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'usg_pct' AS column_name, false AS required, COUNT(*) FILTER (WHERE usg_pct IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE usg_pct IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'ts_pct' AS column_name, false AS required, COUNT(*) FILTER (WHERE ts_pct IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE ts_pct IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'ast_pct' AS column_name, false AS required, COUNT(*) FILTER (WHERE ast_pct IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT false OR COUNT(*) FILTER (WHERE ast_pct IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
UNION ALL
SELECT 'season' AS column_name, true AS required, COUNT(*) FILTER (WHERE season IS NULL) AS null_count, CAST(0 AS BIGINT) AS failed_casts,
       (NOT true OR COUNT(*) FILTER (WHERE season IS NULL) = 0) AND 0 = 0 AS ok FROM player_seasons
