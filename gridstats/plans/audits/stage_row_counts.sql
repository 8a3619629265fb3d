SELECT category,
       (SELECT count(*) FROM listings l WHERE l.category = c.category) AS listed_rows,
       (SELECT count(*) FROM listings l JOIN cards USING (id)
        WHERE l.category = c.category) AS card_rows,
       (SELECT count(*) FROM listings l JOIN cards USING (id) JOIN geocodes USING (id)
        WHERE l.category = c.category) AS geocoded_rows,
       (SELECT count(*) FROM points p WHERE p.category = c.category) AS point_rows,
       (SELECT count(*) FROM cell_points p
        WHERE p.category = c.category AND is_interior) AS cell_matches,
       (SELECT count(*) FROM points p ANTI JOIN (FROM cell_cards WHERE is_interior) USING (x, y)
        WHERE p.category = c.category) AS unmatched_points
FROM categories c
