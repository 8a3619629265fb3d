-- Tables that the SQL definitions share, in DuckDB's dialect. They use plain range joins and
-- one row per listing, with none of the buckets and weights that the Spark jobs rely on.
WITH
parsed AS (
    SELECT source, id, [
        CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND abs(TRY_CAST(raw AS DOUBLE)) < 10000
             THEN TRY_CAST(raw AS DOUBLE) + 0 END
        FOR raw IN texts] AS numbers
    FROM (SELECT 'geocode' AS source, id, [longitude, latitude] AS texts FROM geocodes
          UNION ALL SELECT 'area', cell_id, [minx, maxx, miny, maxy] FROM grid_cells
          UNION ALL SELECT 'city', cell_id, [minx, maxx, miny, maxy] FROM city_cells)
),
located_geocodes AS (
    SELECT id, numbers[1] AS x, numbers[2] AS y
    FROM parsed
    WHERE source = 'geocode' AND x IS NOT NULL AND y IS NOT NULL
),
located_cards AS (SELECT * FROM cards JOIN located_geocodes USING (id)),
categories AS (SELECT unnest(['accident', 'crime', 'sufferer']) AS category),
listings AS (
    SELECT 'accident' AS category, cardid AS id FROM card_accidents
    UNION ALL SELECT 'crime', cardid FROM card_criminals
    UNION ALL SELECT 'sufferer', cardid FROM card_sufferers
),
points AS (SELECT * FROM located_cards JOIN listings USING (id)),
accidents AS (SELECT * FROM points WHERE category = 'accident'),
city_sufferer_cards AS (
    SELECT * FROM cards
    WHERE contains(addresstext, 'Казань') AND id IN (SELECT cardid FROM card_sufferers)
),
grid_rows AS (
    SELECT source AS grid, id AS cell_id,
           numbers[1] AS min_x, numbers[2] AS max_x, numbers[3] AS min_y, numbers[4] AS max_y
    FROM parsed
    WHERE source <> 'geocode'
),
any_cells AS (
    SELECT *,
           (min_x + max_x) / 2 AS centre_x, (min_y + max_y) / 2 AS centre_y,
           max_x - min_x / 2 + min_x AS written_x, max_y - min_y / 2 + min_y AS written_y
    FROM grid_rows
    WHERE min_x < max_x AND min_y < max_y
),
cells AS (SELECT * FROM any_cells WHERE grid = 'area'),
any_pairs AS NOT MATERIALIZED (
    SELECT grid, a.cell_id AS src, b.cell_id AS dst,
           sqrt(greatest(a.min_x - b.max_x, b.min_x - a.max_x, 0) ** 2
                + greatest(a.min_y - b.max_y, b.min_y - a.max_y, 0) ** 2) AS gap,
           111.139e0 * sqrt((a.centre_x - b.centre_x) * (a.centre_x - b.centre_x)
                            + (a.centre_y - b.centre_y) * (a.centre_y - b.centre_y)) AS distance_km,
           111.139e0 * sqrt((a.written_x - b.written_x) ** 2
                            + (a.written_y - b.written_y) ** 2) AS written_km
    FROM any_cells a JOIN any_cells b USING (grid)
    WHERE a.cell_id <> b.cell_id
),
any_neighbours AS (SELECT * FROM any_pairs WHERE gap <= 0.01e0),
neighbours AS (SELECT * FROM any_neighbours WHERE grid = 'area'),
rings AS (SELECT * FROM (VALUES (0, 5), (5, 10), (10, 20)) r(inner_km, ring_km)),
ring_pairs AS (
    SELECT *,
           CASE WHEN distance_km <= 5 THEN 5 WHEN distance_km <= 10 THEN 10 ELSE 20 END AS ring_km
    FROM any_pairs
    WHERE grid = 'area' AND distance_km <= 20
),
any_cell_cards AS (
    SELECT c.grid, c.cell_id, p.*, p.x > c.min_x AND p.y > c.min_y AS is_interior
    FROM any_cells c
    JOIN located_cards p ON p.x >= c.min_x AND p.x < c.max_x AND p.y >= c.min_y AND p.y < c.max_y
),
cell_cards AS (SELECT * FROM any_cell_cards WHERE grid = 'area'),
any_cell_points AS (SELECT * FROM any_cell_cards JOIN listings USING (id)),
cell_points AS (SELECT * FROM any_cell_points WHERE grid = 'area'),
cell_accidents AS (SELECT * FROM cell_points WHERE category = 'accident'),

-- Every map that a statistic is taken of: a value v per cell.
maps AS (
    SELECT category AS map, c.grid, c.cell_id, count(id)::DOUBLE AS v
    FROM (SELECT * FROM cells, categories) c LEFT JOIN cell_points USING (cell_id, category)
    GROUP BY ALL
    UNION ALL
    SELECT 'month ' || month, c.grid, c.cell_id, count(id)
    FROM (SELECT * FROM cells, (SELECT DISTINCT date_trunc('month', datetime)::DATE AS month
                                FROM cell_accidents WHERE datetime IS NOT NULL)) c
    LEFT JOIN cell_accidents p ON p.cell_id = c.cell_id AND date_trunc('month', datetime) = month
    GROUP BY ALL
    UNION ALL
    SELECT 'hour ' || start_hour, c.grid, c.cell_id, count(id)
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS start_hour FROM any_cells WHERE grid = 'city') c
    LEFT JOIN any_cell_points p ON p.grid = c.grid AND p.cell_id = c.cell_id
          AND category = 'crime' AND hour(datetime) // 6 * 6 = start_hour
    GROUP BY ALL
    UNION ALL
    SELECT 'sufferer share', grid, cell_id,
           count(DISTINCT id) FILTER (id IN (SELECT cardid FROM card_sufferers))
               / count(DISTINCT id)
    FROM cell_cards
    GROUP BY grid, cell_id
),
map_moments AS (
    SELECT map, count(*) AS n, sum(v) AS total, sum(v * v) AS squares, avg(v) AS mean,
           var_pop(v) * count(*) AS m2
    FROM maps
    GROUP BY map
),
map_cells AS (SELECT *, v - mean AS d FROM maps JOIN map_moments USING (map)),
map_pairs AS (
    SELECT a.map, src, dst, a.v AS vi, b.v AS vj, a.d AS di, b.d AS dj
    FROM any_neighbours e
    JOIN map_cells a ON a.grid = e.grid AND a.cell_id = e.src
    JOIN map_cells b ON b.map = a.map AND b.cell_id = e.dst
),
map_locals AS (
    SELECT c.*, coalesce(p.pairs, 0) AS neighbour_count, coalesce(p.around, 0) AS neighbour_sum,
           neighbour_count + 1 AS w,
           (neighbour_sum + v - w * mean)
               / nullif(sqrt(m2 / n) * sqrt(w * (n - w) / nullif(n - 1, 0)), 0) AS z
    FROM map_cells c
    LEFT JOIN (SELECT map, src AS cell_id, count(*) AS pairs, sum(vj) AS around
               FROM map_pairs GROUP BY ALL) p USING (map, cell_id)
),
map_globals AS (
    SELECT map, coalesce(m.n, 0) AS n, coalesce(m.total, 0) AS total, squares, mean, m2,
           coalesce(pairs, 0) AS s0,
           m.n / pairs * cross_products / nullif(m2, 0) AS moran_i,
           -1 / nullif(coalesce(m.n, 0) - 1, 0) AS expected_i,
           (m.n - 1) * squared_gaps / nullif(2 * pairs * m2, 0) AS geary_c,
           products / nullif(m.total * m.total - squares, 0) AS general_g
    FROM (SELECT category AS map FROM categories UNION SELECT map FROM maps)
    LEFT JOIN map_moments m USING (map)
    LEFT JOIN (SELECT map, count(*) AS pairs, sum(di * dj) AS cross_products,
                      sum((vi - vj) ** 2) AS squared_gaps, sum(vi * vj) AS products
               FROM map_pairs GROUP BY map) USING (map)
),
accident_cells AS (SELECT * FROM map_locals WHERE map = 'accident'),
accident_globals AS (
    SELECT *, 2e0 * s0 AS s1, n * m4 / nullif(m2 * m2, 0) AS b2,
           CASE WHEN n >= 4 THEN n::DOUBLE END AS k
    FROM map_globals,
         (SELECT coalesce(4 * sum(neighbour_count ** 2), 0) AS s2, sum(d ** 4) AS m4,
                 sum(v ** 3) AS cubes, sum(v ** 4) AS fourths
          FROM accident_cells)
    WHERE map = 'accident'
),

-- The legacy index for every grid, category and closed ring.
interior_counts AS (
    SELECT grid, category, cell_id, count(*) AS c
    FROM any_cell_points
    WHERE is_interior
    GROUP BY ALL
),
legacy_pairs AS (
    SELECT e.grid, a.category, ring_km, src, dst, written_km, a.c AS ci, b.c AS cj,
           avg(a.c) OVER (PARTITION BY e.grid, a.category, ring_km) AS m
    FROM any_neighbours e
    JOIN rings ON written_km BETWEEN inner_km AND ring_km
    JOIN interior_counts a ON a.grid = e.grid AND a.cell_id = src
    JOIN interior_counts b ON b.grid = e.grid AND b.cell_id = dst AND b.category = a.category
),
legacy_indices AS (
    SELECT grid, category, ring_km, n, s0, count(ci) AS kept_pairs, n / nullif(s0, 0) AS n_over_s0,
           avg(ci) AS mean_count,
           n / s0 * sum((ci - m) * (cj - m)) / nullif(sum((ci - m) ** 2), 0) AS moran_i,
           -1 / nullif(n - 1, 0) AS expected_i
    FROM (SELECT g.grid, category, ring_km,
                 (SELECT count(*) FROM any_cells c WHERE c.grid = g.grid) AS n,
                 (SELECT count(*) FROM any_neighbours e WHERE e.grid = g.grid) AS s0
          FROM (VALUES ('area'), ('city')) g(grid), categories, rings)
    LEFT JOIN legacy_pairs USING (grid, category, ring_km)
    GROUP BY grid, category, ring_km, n, s0
),

matrix_entries AS (
    SELECT matrix_id, row_no, cell_id, generate_subscripts(entries, 1) - 1 AS col_no,
           unnest(entries) AS weight
    FROM adjacency_rows
),
matrix_links AS (SELECT * FROM matrix_entries WHERE isfinite(weight) AND weight > 0),
supplied_edges AS (
    SELECT a.cell_id AS src, b.cell_id AS dst, weight, a.v AS vi, b.v AS vj, a.d AS di, b.d AS dj
    FROM matrix_links e
    JOIN adjacency_rows r ON r.matrix_id = e.matrix_id AND r.row_no = e.col_no
    JOIN accident_cells a ON a.cell_id = e.cell_id
    JOIN accident_cells b ON b.cell_id = r.cell_id
    WHERE a.cell_id <> b.cell_id
),

-- The fields of each delivered line, unquoted.
line_fields AS (
    SELECT file_id, line_no,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"')
                                ELSE f END, '')
           ) AS fields
    FROM geocode_lines
    WHERE line_no > 0 AND trim(line_text, ' ') <> ''
),
delivered_lines AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
                   THEN TRY_CAST(fields[1] AS BIGINT) END AS id
    FROM line_fields
)
