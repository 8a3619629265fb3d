SELECT c.cell_id, c.ring_km, count(dst) AS cell_count, coalesce(sum(b.v), 0)::BIGINT AS point_count
FROM (SELECT * FROM cells, rings) c
LEFT JOIN ring_pairs p ON p.src = c.cell_id AND p.ring_km = c.ring_km
LEFT JOIN accident_cells b ON b.cell_id = p.dst
GROUP BY ALL
