SELECT cell_id, v::BIGINT AS point_count,
       avg(vj) + coalesce(greatest(1 - avg(vj) / nullif(var_pop(vj), 0), 0), 0) * (v - avg(vj))
           AS smoothed_count
FROM (SELECT src AS cell_id, vi AS v, vj FROM map_pairs WHERE map = 'accident'
      UNION ALL SELECT cell_id, v, v FROM accident_cells)
GROUP BY cell_id, v
