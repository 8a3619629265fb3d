SELECT ring_km, g.n, count(src) AS s0,
       g.n / count(src) * sum(a.d * b.d) / nullif(g.m2, 0) AS moran_i, g.expected_i
FROM (SELECT * FROM rings, accident_globals) g
LEFT JOIN ring_pairs USING (ring_km)
LEFT JOIN accident_cells a ON a.cell_id = src
LEFT JOIN accident_cells b ON b.cell_id = dst
GROUP BY ring_km, g.n, g.m2, g.expected_i
