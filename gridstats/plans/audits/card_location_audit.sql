SELECT id,
       (SELECT count(*) FROM geocodes g WHERE g.id = c.id) AS geocode_rows,
       (SELECT count(DISTINCT (x, y)) FROM located_geocodes g WHERE g.id = c.id) AS location_count,
       CASE WHEN id NOT IN (SELECT id FROM geocodes WHERE id IS NOT NULL) THEN 'no_geocode'
            WHEN id NOT IN (SELECT id FROM located_cards) THEN 'unreadable'
            WHEN id IN (SELECT id FROM located_cards GROUP BY id HAVING count(DISTINCT (x, y)) > 1)
                THEN 'conflicting'
            WHEN id IN (SELECT id FROM cell_cards) THEN 'in_grid'
            WHEN id IN (SELECT id FROM located_cards
                        JOIN cells ON y >= min_x AND y < max_x AND x >= min_y AND x < max_y)
                THEN 'swapped'
            ELSE 'outside' END AS status
FROM cards c
