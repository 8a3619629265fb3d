SELECT map AS category, total::BIGINT AS point_count, moran_i, geary_c, general_g,
       (SELECT count(*) FROM map_locals c WHERE c.map = g.map AND z >= 1.96) AS hot_cells
FROM map_globals g
WHERE map IN (FROM categories)
