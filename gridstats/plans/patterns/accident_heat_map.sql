SELECT ix, iy, sum(3 * (1 - (d / 0.01e0) ** 2) ** 2 / (pi() * 1.11139e0 ** 2)) AS density
FROM (SELECT round(x * 512)::BIGINT + dx AS ix, round(y * 512)::BIGINT + dy AS iy,
             sqrt((x - ix / 512) ** 2 + (y - iy / 512) ** 2) AS d
      FROM accidents, range(-6, 7) across(dx), range(-6, 7) down(dy))
WHERE d < 0.01e0
GROUP BY ix, iy
HAVING density >= 0.001e0
