SELECT datetime::DATE AS incident_day, count(*) AS card_count
FROM city_sufferer_cards
WHERE datetime IS NOT NULL
GROUP BY ALL
