SELECT cell_id, card_count, v AS share, z,
       CASE WHEN z >= 1.96 THEN 'hot' WHEN z <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM map_locals
JOIN (SELECT cell_id, count(DISTINCT id) AS card_count FROM cell_cards GROUP BY ALL) USING (cell_id)
WHERE map = 'sufferer share'
