SELECT a.cell_id AS cell_a, b.cell_id AS cell_b,
       (least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x))
           * (least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y)) AS overlap_area,
       CASE WHEN (a.min_x, a.max_x, a.min_y, a.max_y) = (b.min_x, b.max_x, b.min_y, b.max_y)
                THEN 'equal'
            WHEN least(a.min_x - b.min_x, b.max_x - a.max_x,
                       a.min_y - b.min_y, b.max_y - a.max_y) >= 0
              OR least(b.min_x - a.min_x, a.max_x - b.max_x,
                       b.min_y - a.min_y, a.max_y - b.max_y) >= 0
                THEN 'nested'
            ELSE 'partial' END AS relation
FROM cells a
JOIN cells b ON a.min_x < b.max_x AND b.min_x < a.max_x AND a.min_y < b.max_y AND b.min_y < a.max_y
WHERE a.cell_id < b.cell_id
