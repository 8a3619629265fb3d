SELECT cell_id, v::BIGINT AS point_count, neighbour_count,
       (neighbour_sum + v) / nullif(total, 0) AS g_star, z
FROM accident_cells
