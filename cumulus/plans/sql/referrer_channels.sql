SELECT referrer,
       CASE WHEN referrer LIKE '%linkup%' THEN 'Linkup'
            WHEN referrer LIKE '%t.chirp%' OR referrer LIKE '%l.chirp%' THEN 'Chirp'
            WHEN referrer LIKE '%findly%' THEN 'Findly'
            WHEN referrer LIKE '%lernwerk%' THEN 'On Site'
            ELSE referrer END AS channel,
       COUNT(*) AS hits
FROM web_events WHERE referrer IS NOT NULL GROUP BY referrer
