SELECT g.id, longitude, latitude, c.id IS NOT NULL AS has_card,
       createddatetime, addresstext, applicantlocation
FROM geocodes g LEFT JOIN cards c ON c.id = g.id
