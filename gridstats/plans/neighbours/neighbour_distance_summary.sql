SELECT 'midpoint' AS centre, count(*) AS edge_count, avg(distance_km) AS mean_km,
       stddev_pop(distance_km) AS deviation_km
FROM neighbours
UNION ALL
SELECT 'legacy', count(*), avg(written_km), stddev_pop(written_km) FROM neighbours
