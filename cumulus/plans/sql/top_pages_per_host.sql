WITH c AS (SELECT host, url, COUNT(*) AS hits FROM web_events GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY host ORDER BY hits DESC, url ASC) AS rank FROM c)
SELECT host, CAST(rank AS INT) AS rank, url, hits FROM r WHERE rank <= 10
