WITH daily AS (
    SELECT cell_id, datetime::DATE AS incident_day, count(*) AS point_count
    FROM cell_accidents
    GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.point_count), 0)::BIGINT AS prior_count
FROM daily d
LEFT JOIN daily e ON e.cell_id = d.cell_id AND d.incident_day - e.incident_day BETWEEN 1 AND 28
WHERE d.point_count >= 3 AND d.incident_day >= (SELECT min(datetime)::DATE + 28 FROM cards)
GROUP BY ALL
HAVING 28 * d.point_count > 3 * prior_count
