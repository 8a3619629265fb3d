SELECT map[6:]::INT AS start_hour, cell_id, v::BIGINT AS point_count, z
FROM map_locals
WHERE map LIKE 'hour %'
