WITH py AS (SELECT actorid, year, AVG(CAST(rating AS DOUBLE)) AS r FROM actor_films GROUP BY 1, 2),
f AS (SELECT actorid, MIN(year) AS first_year FROM py GROUP BY 1),
s AS (SELECT actorid, CAST(unnest(generate_series(first_year, 2022)) AS INT) AS y FROM f),
l AS (SELECT s.actorid, s.y, MAX(py.year) AS last_year FROM s JOIN py ON py.actorid = s.actorid AND py.year <= s.y GROUP BY 1, 2),
b AS (SELECT l.actorid, l.y,
             CASE WHEN py.r > 8 THEN 'star' WHEN py.r > 7 THEN 'good' WHEN py.r > 6 THEN 'average' ELSE 'bad' END AS quality_class,
             l.last_year = l.y AS is_active
      FROM l JOIN py ON py.actorid = l.actorid AND py.year = l.last_year),
c AS (SELECT *, CASE WHEN LAG(y) OVER w IS NOT NULL AND LAG(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                          AND LAG(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS chg
      FROM b WINDOW w AS (PARTITION BY actorid ORDER BY y)),
r AS (SELECT *, SUM(chg) OVER (PARTITION BY actorid ORDER BY y) AS run FROM c)
SELECT actorid, quality_class, is_active, CAST(MIN(y) AS INT) AS start_year, CAST(MAX(y) AS INT) AS end_year,
       2022 AS current_year
FROM r GROUP BY actorid, run, quality_class, is_active
