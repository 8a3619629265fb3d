WITH both_ways AS (
    SELECT src, dst, sum(weight) AS weight
    FROM (SELECT src, dst, weight FROM supplied_edges
          UNION ALL SELECT dst, src, weight FROM supplied_edges)
    GROUP BY ALL
),
sums AS (
    SELECT n, k, b2, m2, expected_i,
           (SELECT coalesce(sum(weight), 0) FROM supplied_edges) AS s0,
           (SELECT coalesce(sum(weight ** 2) / 2, 0) FROM both_ways) AS s1,
           (SELECT coalesce(sum(strength ** 2), 0)
            FROM (SELECT sum(weight) AS strength FROM both_ways GROUP BY src)) AS s2,
           (SELECT sum(weight * di * dj) FROM supplied_edges) AS cross_products
    FROM accident_globals
)
SELECT n, s0, s1, s2, n * cross_products / nullif(s0 * m2, 0) AS moran_i,
       (k * ((k * k - 3 * k + 3) * s1 - k * s2 + 3 * s0 ** 2)
        - b2 * ((k * k - k) * s1 - 2 * k * s2 + 6 * s0 ** 2))
           / nullif((k - 1) * (k - 2) * (k - 3) * s0 ** 2, 0) - expected_i ** 2 AS variance,
       CASE WHEN variance > 0 THEN (moran_i - expected_i) / sqrt(variance) END AS z
FROM sums
