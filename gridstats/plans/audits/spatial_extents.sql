SELECT 'accident_points' AS dataset, count(*) AS row_count,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM accidents
UNION ALL
SELECT 'grid_cells', count(*), min(min_x), max(max_x), min(min_y), max(max_y) FROM cells
UNION ALL
SELECT 'city_cells', count(*), min(min_x), max(max_x), min(min_y), max(max_y)
FROM any_cells WHERE grid = 'city'
