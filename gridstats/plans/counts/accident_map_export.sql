WITH inside AS (SELECT * FROM cell_accidents WHERE is_interior)
SELECT 'cell' AS layer, cell_id,
       (SELECT count(*) FROM inside WHERE inside.cell_id = cells.cell_id) AS point_count,
       NULL AS id, NULL AS createddatetime, NULL AS addresstext, NULL AS applicantlocation,
       'Polygon' AS geometry_type,
       [min_x, min_y, max_x, min_y, max_x, max_y, min_x, max_y, min_x, min_y] AS coordinates
FROM cells
UNION ALL
SELECT 'accident', cell_id, NULL, id, createddatetime, addresstext, applicantlocation, 'Point', [x, y]
FROM inside
