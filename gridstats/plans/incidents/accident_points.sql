SELECT id, x, y, createddatetime, addresstext, applicantlocation FROM accidents
