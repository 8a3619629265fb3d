WITH weights AS (
    SELECT 'binary' AS weighting, src, dst, 1e0 AS weight FROM neighbours
    UNION ALL SELECT 'row', src, dst, 1 / count(*) OVER (PARTITION BY src) FROM neighbours
    UNION ALL SELECT 'band', src, dst, 1 FROM ring_pairs WHERE distance_km <= 5
    UNION ALL SELECT 'inverse', src, dst, 1 / distance_km FROM ring_pairs
              WHERE distance_km > 0.001 AND distance_km <= 5
)
SELECT weighting, count(weight) AS pair_count, coalesce(sum(weight), 0) AS s0,
       g.n / sum(weight) * sum(weight * a.d * b.d) / nullif(g.m2, 0) AS moran_i
FROM (SELECT *, unnest(['binary', 'row', 'band', 'inverse']) AS weighting FROM accident_globals) g
LEFT JOIN weights USING (weighting)
LEFT JOIN accident_cells a ON a.cell_id = src
LEFT JOIN accident_cells b ON b.cell_id = dst
GROUP BY weighting, g.n, g.m2
