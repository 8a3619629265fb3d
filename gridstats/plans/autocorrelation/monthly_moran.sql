SELECT map[7:]::DATE AS month_start, total::BIGINT AS point_count, moran_i
FROM map_globals
WHERE map LIKE 'month %'
