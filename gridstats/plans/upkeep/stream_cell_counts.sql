SELECT cell_id, count(*) AS point_count, max(createddatetime) AS last_created
FROM cell_accidents
GROUP BY cell_id
