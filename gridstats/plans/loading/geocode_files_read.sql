SELECT id, fields[2] AS address, fields[3] AS translated_address,
       fields[4] AS longitude, fields[5] AS latitude
FROM delivered_lines
