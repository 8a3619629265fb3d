SELECT id, addresscode, addresstext, datetime::DATE::TIMESTAMP AS datetime
FROM city_sufferer_cards
ORDER BY id
