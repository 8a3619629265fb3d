SELECT cell_id, count(id) AS near_points, count(DISTINCT id) AS near_cards
FROM cells
LEFT JOIN accidents ON sqrt(greatest(min_x - x, x - max_x, 0) ** 2
                            + greatest(min_y - y, y - max_y, 0) ** 2) <= 0.01e0 + 1e-12
GROUP BY cell_id
