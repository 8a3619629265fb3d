SELECT n, s0, mean AS mean_count, moran_i, expected_i FROM accident_globals
