WITH RECURSIVE spots AS (
    SELECT x, y, count(*) AS point_count, row_number() OVER (ORDER BY x, y) AS spot
    FROM accidents
    GROUP BY x, y
),
close AS (
    SELECT a.spot, b.spot AS other, b.point_count
    FROM spots a JOIN spots b ON b.x BETWEEN a.x - 0.002 AND a.x + 0.002
    WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.001e0 + 1e-12
),
cores AS (SELECT spot FROM close GROUP BY spot HAVING sum(point_count) >= 5),
reached AS (
    SELECT spot, spot AS origin FROM cores
    UNION
    SELECT other, origin FROM reached JOIN cores USING (spot) JOIN close USING (spot)
)
SELECT s.x, s.y, s.point_count,
       CASE WHEN s.spot IN (FROM cores) THEN 'core'
            WHEN origin IS NULL THEN 'noise' ELSE 'border' END AS role,
       named.x AS cluster_x, named.y AS cluster_y
FROM spots s
LEFT JOIN (SELECT spot, min(origin) AS origin FROM reached GROUP BY spot) USING (spot)
LEFT JOIN spots named ON named.spot = origin
