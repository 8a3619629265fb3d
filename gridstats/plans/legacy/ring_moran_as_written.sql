SELECT ring_km, n, s0, kept_pairs, mean_count, moran_i
FROM legacy_indices
WHERE grid = 'area' AND category = 'accident'
