SELECT x, y, count(DISTINCT id) AS card_count, count(DISTINCT addresstext) AS address_count,
       min(id) AS first_id
FROM located_cards
GROUP BY x, y
HAVING card_count >= 5
