SELECT src, dst, distance_km,
       row_number() OVER (PARTITION BY src ORDER BY distance_km, dst)::INT AS place, 1e0 AS weight
FROM any_pairs
WHERE grid = 'area'
QUALIFY place <= 8
