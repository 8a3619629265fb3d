WITH study AS (
    SELECT min(min_x) AS x0, max(max_x) AS x1, min(min_y) AS y0, max(max_y) AS y1 FROM cells
),
spots AS (
    SELECT x, y, (x1 - x0) * (y1 - y0) * 111.139e0 ** 2 AS area, count(*) AS point_count
    FROM accidents JOIN study ON x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1
    GROUP BY ALL
),
nearest AS (
    SELECT *, (SELECT 111.139e0 * min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2))
               FROM spots b WHERE a.x <> b.x OR a.y <> b.y) AS nearest_km
    FROM spots a
)
SELECT x, y, point_count, nearest_km, mean_km, 0.5e0 * sqrt(area / n) AS expected_km,
       mean_km / expected_km AS ratio, (mean_km - expected_km) / (0.26136e0 * sqrt(area) / n) AS z
FROM nearest, (SELECT avg(nearest_km) AS mean_km, count(*) AS n FROM nearest)
