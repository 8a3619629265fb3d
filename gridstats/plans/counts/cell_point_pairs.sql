SELECT cell_id, written_x AS centre_x, written_y AS centre_y, x, y,
       id, createddatetime, addresstext, applicantlocation
FROM cell_accidents JOIN cells USING (cell_id)
WHERE is_interior
