SELECT src, dst, distance_km, 1e0 AS weight, 1 / count(*) OVER (PARTITION BY src) AS row_weight
FROM ring_pairs
WHERE distance_km <= 5
