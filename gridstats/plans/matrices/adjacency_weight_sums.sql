WITH edges AS (SELECT matrix_id, row_no AS i, col_no AS j, weight FROM matrix_links WHERE i <> j),
both_ways AS (
    SELECT matrix_id, i, j, sum(weight) AS weight
    FROM (FROM edges UNION ALL SELECT matrix_id, j, i, weight FROM edges)
    GROUP BY ALL
),
nodes AS (SELECT matrix_id, i, sum(weight) AS weight FROM both_ways GROUP BY ALL)
SELECT matrix_id,
       (SELECT count(*) FROM edges e WHERE e.matrix_id = m.matrix_id) AS edge_count,
       (SELECT coalesce(sum(weight), 0) FROM edges e WHERE e.matrix_id = m.matrix_id) AS s0,
       (SELECT coalesce(sum(weight ** 2) / 2, 0) FROM both_ways e
        WHERE e.matrix_id = m.matrix_id) AS s1,
       (SELECT coalesce(sum(weight ** 2), 0) FROM nodes e WHERE e.matrix_id = m.matrix_id) AS s2
FROM (SELECT DISTINCT matrix_id FROM adjacency_rows) m
