WITH reached AS (
    SELECT a.cell_id AS src, b.cell_id AS dst,
           greatest(0.01e0, sqrt((a.max_x - a.min_x) ** 2 + (a.max_y - a.min_y) ** 2) / 2) AS radius
    FROM cells a JOIN cells b ON a.cell_id <> b.cell_id
    WHERE sqrt(greatest(b.min_x - a.centre_x, a.centre_x - b.max_x, 0) ** 2
               + greatest(b.min_y - a.centre_y, a.centre_y - b.max_y, 0) ** 2) <= radius + 1e-9
)
SELECT *, EXISTS (FROM reached back WHERE back.src = r.dst AND back.dst = r.src) AS mutual
FROM reached r
