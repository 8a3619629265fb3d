WITH box AS (
    SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
    FROM located_geocodes
    WHERE abs(x) <= 180 AND abs(y) <= 90
)
SELECT side, ix * side + iy AS cell_id,
       x0 + ix * (x1 - x0) / side AS min_x,
       if(ix + 1 = side, x1, x0 + (ix + 1) * (x1 - x0) / side) AS max_x,
       y0 + iy * (y1 - y0) / side AS min_y,
       if(iy + 1 = side, y1, y0 + (iy + 1) * (y1 - y0) / side) AS max_y
FROM box, (VALUES (7), (10)) s(side), range(10) h(ix), range(10) u(iy)
WHERE ix < side AND iy < side AND x0 < x1 AND y0 < y1
