SELECT a.map AS category_a, b.map AS category_b,
       a.n / nullif(a.s0, 0)
           * (SELECT sum(p.di * q.dj) FROM map_pairs p JOIN map_pairs q USING (src, dst)
              WHERE p.map = a.map AND q.map = b.map)
           / nullif(sqrt(a.m2 * b.m2), 0) AS cross_i,
       (SELECT sum(p.d * q.d) FROM map_cells p JOIN map_cells q USING (cell_id)
        WHERE p.map = a.map AND q.map = b.map)
           / nullif(sqrt(a.m2 * b.m2), 0) AS same_cell_r
FROM map_globals a JOIN map_globals b ON a.map < b.map
WHERE a.map IN (FROM categories) AND b.map IN (FROM categories)
