WITH reached AS (
    SELECT a.cell_id AS src, b.cell_id AS dst,
           111.139e0 * sqrt((a.written_x - b.written_x) ** 2 + (a.written_y - b.written_y) ** 2) AS km
    FROM cells a JOIN cells b ON a.cell_id <> b.cell_id
    WHERE sqrt(greatest(b.min_x - a.centre_x, a.centre_x - b.max_x, 0) ** 2
               + greatest(b.min_y - a.centre_y, a.centre_y - b.max_y, 0) ** 2)
          <= greatest(0.01e0, sqrt((a.max_x - a.min_x) ** 2 + (a.max_y - a.min_y) ** 2) / 2) + 1e-9
),
counted AS (SELECT * FROM interior_counts WHERE grid = 'area' AND category = 'accident'),
kept AS (
    SELECT a.c AS ci, b.c AS cj, avg(a.c) OVER () AS m
    FROM reached JOIN counted a ON a.cell_id = src JOIN counted b ON b.cell_id = dst
    WHERE km <= 5
)
SELECT n, s0, kept_pairs, n / nullif(s0, 0) AS n_over_s0, mean_count,
       n / s0 * products / nullif(squares, 0) AS moran_i, -1 / nullif(n - 1, 0) AS expected_i
FROM (SELECT count(*) AS n FROM cells), (SELECT count(*) AS s0 FROM reached),
     (SELECT count(*) AS kept_pairs, avg(ci) AS mean_count,
             sum((ci - m) * (cj - m)) AS products, sum((ci - m) ** 2) AS squares
      FROM kept)
