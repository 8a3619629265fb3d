SELECT src, dst, gap, distance_km, written_km FROM neighbours
