SELECT src, dst, written_km, ci AS src_value, cj AS dst_value, m AS mean_count,
       ci - m AS src_deviation, cj - m AS dst_deviation,
       (ci - m) * (cj - m) AS product, (ci - m) ** 2 AS src_square
FROM legacy_pairs
WHERE grid = 'area' AND category = 'accident' AND ring_km = 5
