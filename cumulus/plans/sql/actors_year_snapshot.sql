WITH f AS (SELECT * FROM actor_films WHERE year <= 2000),
y AS (SELECT actorid, MAX(year) AS last_year FROM f GROUP BY 1),
q AS (SELECT f.actorid, AVG(CAST(rating AS DOUBLE)) AS r
      FROM f JOIN y ON y.actorid = f.actorid AND f.year = y.last_year GROUP BY 1)
SELECT f.actorid, MIN(actor) AS actor,
       list(struct_pack(film := film, votes := votes, rating := rating, filmid := filmid) ORDER BY year, filmid) AS films,
       CASE WHEN q.r > 8 THEN 'star' WHEN q.r > 7 THEN 'good' WHEN q.r > 6 THEN 'average' ELSE 'bad' END AS quality_class,
       MAX(year) = 2000 AS is_active, 2000 AS current_year
FROM f JOIN q ON q.actorid = f.actorid GROUP BY f.actorid, q.r
