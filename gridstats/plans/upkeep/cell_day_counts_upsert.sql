SELECT cell_id, datetime::DATE AS incident_day, count(*) AS point_count
FROM cell_accidents
WHERE datetime IS NOT NULL
GROUP BY ALL
