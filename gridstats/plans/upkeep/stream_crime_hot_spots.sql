SELECT cell_id, v::BIGINT AS point_count, z FROM map_locals WHERE map = 'crime' AND z >= 1.96
