WITH blocks AS (
    SELECT per_degree,
           generate_series(floor(min(min_x) * per_degree)::BIGINT,
                           floor(max(max_x) * per_degree)::BIGINT) AS xs,
           generate_series(floor(min(min_y) * per_degree)::BIGINT,
                           floor(max(max_y) * per_degree)::BIGINT) AS ys
    FROM (SELECT *, unnest([8, 16, 32, 64, 128]) AS per_degree FROM cells)
    GROUP BY per_degree
),
squares AS (
    SELECT per_degree, ix, iy, count(id) AS v,
           count(id) - avg(count(id)) OVER (PARTITION BY per_degree) AS d
    FROM (SELECT per_degree, ix, unnest(ys) AS iy FROM (SELECT *, unnest(xs) AS ix FROM blocks))
    LEFT JOIN (SELECT per_degree, floor(x * per_degree)::BIGINT AS ix,
                      floor(y * per_degree)::BIGINT AS iy, id
               FROM accidents, blocks) USING (per_degree, ix, iy)
    GROUP BY per_degree, ix, iy
),
pairs AS (
    SELECT per_degree, count(*) AS s0, sum(a.d * b.d) AS cross_products
    FROM (SELECT per_degree, ix + dx AS ix, iy + dy AS iy, d
          FROM squares, range(-1, 2) h(dx), range(-1, 2) u(dy) WHERE dx <> 0 OR dy <> 0) a
    JOIN squares b USING (per_degree, ix, iy)
    GROUP BY per_degree
)
SELECT per_degree, count(*) AS n, coalesce(pairs.s0, 0) AS s0, sum(v)::BIGINT AS point_count,
       count(*) / pairs.s0 * cross_products / nullif(sum(d * d), 0) AS moran_i
FROM squares LEFT JOIN pairs USING (per_degree)
GROUP BY per_degree, pairs.s0, cross_products
