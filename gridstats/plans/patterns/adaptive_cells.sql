WITH RECURSIVE counted AS (
    SELECT depth::INT AS depth, floor(x * 2 ** depth)::BIGINT AS ix,
           floor(y * 2 ** depth)::BIGINT AS iy, count(*) AS point_count
    FROM accidents, range(13) d(depth)
    GROUP BY ALL
),
made AS (
    FROM counted WHERE depth = 0
    UNION ALL
    SELECT c.*
    FROM made m
    JOIN counted c ON c.depth = m.depth + 1 AND floor(c.ix / 2) = m.ix AND floor(c.iy / 2) = m.iy
    WHERE m.point_count > 50
)
SELECT depth, ix, iy, 1 / 2 ** depth AS side, ix * side AS min_x, iy * side AS min_y, point_count
FROM made
WHERE point_count <= 50 OR depth = 12
