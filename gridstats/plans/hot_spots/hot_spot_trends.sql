WITH scores AS (
    SELECT cell_id, map[7:]::DATE AS month, z
    FROM map_locals
    WHERE map LIKE 'month %' AND z IS NOT NULL
    QUALIFY max(z) OVER (PARTITION BY cell_id) >= 1.96
),
spreads AS (
    SELECT cell_id, sum(t)::INT AS months,
           sqrt((months * (months - 1) * (2 * months + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18)
               AS spread
    FROM (SELECT cell_id, count(*) AS t FROM scores GROUP BY cell_id, z)
    GROUP BY cell_id
)
SELECT cell_id, months, sum(sign(b.z - a.z))::BIGINT AS trend_score,
       (trend_score - sign(trend_score)) / nullif(spread, 0) AS trend_z
FROM spreads JOIN scores a USING (cell_id) JOIN scores b USING (cell_id)
WHERE a.month <= b.month
GROUP BY cell_id, months, spread
