WITH RECURSIVE hot AS (SELECT cell_id, v FROM accident_cells WHERE z >= 1.96),
reachable AS (
    SELECT cell_id, cell_id AS other, v FROM hot
    UNION
    SELECT r.cell_id, h.cell_id, h.v
    FROM reachable r JOIN neighbours ON src = r.other JOIN hot h ON h.cell_id = dst
)
SELECT cell_id, min(other) AS region_id, count(*) AS region_cells, sum(v)::BIGINT AS region_points
FROM reachable
GROUP BY cell_id
