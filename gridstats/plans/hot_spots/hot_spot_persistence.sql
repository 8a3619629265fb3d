WITH RECURSIVE hot AS (
    SELECT cell_id, map[7:]::DATE AS month FROM map_locals WHERE map LIKE 'month %' AND z >= 1.96
),
runs AS (
    SELECT cell_id, month, 1 AS length FROM hot
    UNION ALL
    SELECT h.cell_id, h.month, length + 1
    FROM runs r JOIN hot h ON h.cell_id = r.cell_id AND h.month = r.month + INTERVAL 1 MONTH
)
SELECT cell_id, count(DISTINCT month)::INT AS hot_months, min(month) AS first_hot,
       max(month) AS last_hot, max(length) AS longest_run
FROM runs
GROUP BY cell_id
