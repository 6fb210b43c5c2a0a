WITH u AS (
  SELECT user_id, COUNT(*) AS hits, MAX(CASE WHEN url = '/signup' THEN 1 ELSE 0 END) AS converted,
         CASE WHEN CAST(('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
              THEN 'control' ELSE 'treatment' END AS variant
  FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id),
m AS (SELECT variant, COUNT(*) AS n, SUM(converted) AS conv, SUM(converted) / COUNT(*) AS rate,
             AVG(hits) AS mean, var_samp(hits) AS var FROM u GROUP BY variant),
t AS (SELECT * FROM m WHERE variant = 'treatment'), c AS (SELECT * FROM m WHERE variant = 'control')
SELECT t.variant,
       t.rate / NULLIF(c.rate, 0) - 1 AS conversion_lift,
       (t.rate - c.rate) / NULLIF(sqrt(((t.conv + c.conv) / (t.n + c.n)) * (1 - (t.conv + c.conv) / (t.n + c.n)) * (1.0 / t.n + 1.0 / c.n)), 0) AS z_conversion,
       t.mean / NULLIF(c.mean, 0) - 1 AS hits_lift,
       (t.mean - c.mean) / NULLIF(sqrt(t.var / t.n + c.var / c.n), 0) AS t_hits
FROM t, c
