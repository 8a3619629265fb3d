SELECT n, s0, kept_pairs, n_over_s0, mean_count, moran_i, expected_i
FROM legacy_indices
WHERE grid = 'area' AND category = 'accident' AND ring_km = 5
