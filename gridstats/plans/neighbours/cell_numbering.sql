SELECT cell_id, row_number() OVER (ORDER BY min_x, min_y, max_x, max_y, cell_id) - 1 AS cell_no
FROM cells
