WITH taken AS (
    SELECT DISTINCT ON (id) id, epoch_us(datetime) AS micros, x, y FROM accidents
    WHERE datetime IS NOT NULL
    ORDER BY id, x, y
),
windows AS (SELECT unnest([1, 24, 168]) AS window_hours),
partners AS (
    SELECT window_hours, count_if(near) AS s, count_if(soon) AS t, count_if(near AND soon) AS c
    FROM (SELECT window_hours, a.id,
                 sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.01e0 + 1e-12 AS near,
                 abs(a.micros - b.micros) <= window_hours * 3600000000 AS soon
          FROM windows, taken a JOIN taken b ON a.id <> b.id)
    GROUP BY window_hours, id
),
sums AS (
    SELECT window_hours, (SELECT count(*) FROM taken) AS n,
           coalesce(sum(s) // 2, 0) AS a, coalesce(sum(t) // 2, 0) AS b,
           coalesce(sum(c) // 2, 0) AS both_ways, sum(s * (s - 1)) AS a2, sum(t * (t - 1)) AS b2
    FROM windows LEFT JOIN partners USING (window_hours)
    GROUP BY window_hours
)
SELECT window_hours, n, a::BIGINT AS space_pairs, b::BIGINT AS time_pairs,
       both_ways::BIGINT AS close_pairs, a * b / nullif(n * (n - 1) / 2, 0) AS expected_pairs,
       close_pairs / nullif(expected_pairs, 0) AS knox_ratio,
       CASE WHEN n >= 4 THEN expected_pairs - expected_pairs ** 2 + a2 * b2 / (n * (n - 1) * (n - 2))
            + 4 * (a * (a - 1) - a2) * (b * (b - 1) - b2) / (1e0 * n * (n - 1) * (n - 2) * (n - 3))
       END AS variance,
       CASE WHEN variance > 0 THEN (close_pairs - expected_pairs) / sqrt(variance) END AS z
FROM sums
