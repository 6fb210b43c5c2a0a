WITH r AS (
  SELECT season, player_name, pts,
         ROW_NUMBER() OVER (PARTITION BY season ORDER BY pts DESC, player_name COLLATE "binary" ASC) AS rank
  FROM player_seasons WHERE pts IS NOT NULL)
SELECT season, CAST(rank AS INT) AS rank, player_name, pts FROM r WHERE rank <= 5
