SELECT cell_id, v::BIGINT AS point_count, neighbour_count,
       neighbour_sum / nullif(total - v, 0) AS g,
       (neighbour_sum - neighbour_count * (total - v) / k)
           / nullif(sqrt(k * (squares - v * v) - (total - v) ** 2) / k
                    * sqrt(neighbour_count * (k - neighbour_count) / nullif(k - 1, 0)), 0) AS z
FROM (SELECT *, nullif(n - 1, 0) AS k FROM accident_cells)
