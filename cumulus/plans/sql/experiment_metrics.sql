WITH u AS (
  SELECT user_id, COUNT(*) AS hits, MAX(CASE WHEN url = '/signup' THEN 1 ELSE 0 END) AS converted,
         CASE WHEN CAST(('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
              THEN 'control' ELSE 'treatment' END AS variant
  FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT variant, COUNT(*) AS units, SUM(converted) AS converters,
       SUM(converted) / COUNT(*) AS conversion_rate, AVG(hits) AS hits_per_unit,
       var_samp(hits) AS hits_var
FROM u GROUP BY variant
