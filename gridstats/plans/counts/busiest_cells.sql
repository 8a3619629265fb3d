SELECT row_number() OVER (ORDER BY v DESC, cell_id)::INT AS place,
       cell_id, v::BIGINT AS point_count,
       (SELECT count(DISTINCT id) FROM cell_accidents p WHERE p.cell_id = c.cell_id) AS card_count,
       v / nullif(total, 0) AS share
FROM accident_cells c
QUALIFY place <= 25
