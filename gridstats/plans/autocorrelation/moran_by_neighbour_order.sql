WITH RECURSIVE walks AS (
    SELECT src, dst, 1 AS steps FROM neighbours
    UNION
    SELECT w.src, e.dst, steps + 1 FROM walks w JOIN neighbours e ON e.src = w.dst WHERE steps < 5
),
shortest AS (SELECT src, dst, min(steps) AS hops FROM walks WHERE src <> dst GROUP BY ALL)
SELECT hops, count(src) AS s0, g.n / count(src) * sum(a.d * b.d) / nullif(g.m2, 0) AS moran_i
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS hops FROM accident_globals) g
LEFT JOIN shortest USING (hops)
LEFT JOIN accident_cells a ON a.cell_id = src
LEFT JOIN accident_cells b ON b.cell_id = dst
GROUP BY hops, g.n, g.m2
