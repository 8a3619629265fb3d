WITH taken AS (
    SELECT DISTINCT ON (id) id, datetime, x, y FROM accidents
    WHERE datetime IS NOT NULL
    ORDER BY id, x, y
)
SELECT a.id, count(b.id) AS forerunner_count,
       first(b.id ORDER BY b.datetime, b.id) AS first_forerunner_id
FROM taken a
LEFT JOIN taken b ON b.datetime BETWEEN a.datetime - INTERVAL 3600 SECONDS AND a.datetime
                 AND (b.datetime < a.datetime OR b.id < a.id)
                 AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.01e0 + 1e-12
GROUP BY a.id
