WITH u AS (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL),
h AS (SELECT user_id,
             CAST(('0x' || substr(md5('signup_button:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM u)
SELECT user_id, 'signup_button' AS experiment,
       CASE WHEN u < 0.5 THEN 'control' ELSE 'treatment' END AS variant,
       CASE WHEN u < 0.5 THEN 'blue' ELSE 'green' END AS button_color
FROM h
