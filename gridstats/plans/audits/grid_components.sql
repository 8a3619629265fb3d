-- The smallest id of a component has no smaller neighbour, so only such ids need to spread.
WITH RECURSIVE reachable AS (
    SELECT cell_id, cell_id AS origin FROM cells
    WHERE cell_id NOT IN (SELECT src FROM neighbours WHERE dst < src)
    UNION
    SELECT dst, origin FROM reachable JOIN neighbours ON src = cell_id AND dst > origin
)
SELECT cell_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_cells,
       (SELECT count(*) FROM neighbours WHERE src = cell_id) AS neighbour_count
FROM reachable
GROUP BY cell_id
