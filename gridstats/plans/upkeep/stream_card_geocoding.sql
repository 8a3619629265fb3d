SELECT id, x, y, createddatetime, addresstext FROM located_cards
