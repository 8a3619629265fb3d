SELECT r.cell_id, r.min_x, r.max_x, r.min_y, r.max_y,
       CASE WHEN c.cell_id IS NOT NULL THEN 'ok'
            WHEN r.min_x + r.max_x + r.min_y + r.max_y IS NULL THEN 'unreadable'
            ELSE 'bad_shape' END AS status,
       centre_x, centre_y, written_x, written_y
FROM grid_rows r LEFT JOIN cells c ON c.cell_id = r.cell_id
WHERE r.grid = 'area'
