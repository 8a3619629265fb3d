SELECT cell_id,
       count(*) FILTER (x > min_x AND x < max_x AND y > min_y AND y < max_y) AS interior_count,
       count(*) FILTER (x < max_x AND y < max_y) AS half_open_count,
       count(x) FILTER ((x < max_x OR max_x = rim_x) AND (y < max_y OR max_y = rim_y))
           AS tiling_count,
       count(x) AS closed_count
FROM (SELECT *, max(max_x) OVER () AS rim_x, max(max_y) OVER () AS rim_y FROM cells)
LEFT JOIN accidents ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
GROUP BY cell_id
