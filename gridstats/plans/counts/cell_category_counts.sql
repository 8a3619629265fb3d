SELECT cell_id, (SELECT count(*) FROM cell_cards p WHERE p.cell_id = c.cell_id) AS location_count,
       count(*) FILTER (category = 'accident') AS accident_count,
       count(*) FILTER (category = 'crime') AS crime_count,
       count(*) FILTER (category = 'sufferer') AS sufferer_count
FROM cells c LEFT JOIN cell_points USING (cell_id)
GROUP BY c.cell_id
