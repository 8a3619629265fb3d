WITH midpoints AS (
    SELECT cell_id, centre_x AS x, centre_y AS y FROM cells WHERE abs(x) <= 180 AND abs(y) <= 90
)
SELECT a.cell_id AS src, b.cell_id AS dst,
       2 * 6371.0088e0 * asin(least(1, sqrt(
           sin(radians(a.y - b.y) / 2) ** 2
           + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(a.x - b.x) / 2) ** 2
       ))) AS distance_km,
       111.139e0 * sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS planar_km
FROM midpoints a JOIN midpoints b ON a.cell_id <> b.cell_id
WHERE distance_km <= 5
