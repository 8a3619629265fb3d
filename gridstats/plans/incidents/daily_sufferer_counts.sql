SELECT datetime::DATE::TIMESTAMP AS datetime, count(*)::DOUBLE AS count
FROM city_sufferer_cards
GROUP BY ALL
