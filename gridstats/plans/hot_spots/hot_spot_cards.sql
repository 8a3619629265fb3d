SELECT DISTINCT cell_id, id, z, datetime, addresstext,
       (SELECT count(*) FROM card_sufferers WHERE cardid = id) AS sufferer_count
FROM cell_accidents JOIN accident_cells USING (cell_id)
WHERE z >= 1.96
