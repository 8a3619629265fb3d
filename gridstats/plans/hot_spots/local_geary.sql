SELECT cell_id, v::BIGINT AS point_count, neighbour_count,
       (SELECT avg((vi - vj) ** 2) FROM map_pairs p WHERE p.map = c.map AND p.src = c.cell_id)
           / nullif(m2 / n, 0) AS local_c
FROM accident_cells c
