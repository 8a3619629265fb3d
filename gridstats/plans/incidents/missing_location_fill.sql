WITH placed AS (
    SELECT id, x, y,
           nullif(regexp_replace(lower(addresstext), '[ \t\r\n\xA0]', '', 'g'), '') AS address
    FROM cards
    LEFT JOIN (SELECT DISTINCT ON (id) * FROM located_geocodes ORDER BY id, x, y) USING (id)
),
commonest AS (
    SELECT DISTINCT ON (address) *
    FROM (SELECT address, x, y, count(*) AS support FROM placed WHERE x IS NOT NULL GROUP BY ALL)
    ORDER BY address, support DESC, x, y
)
SELECT id, coalesce(p.x, c.x) AS x, coalesce(p.y, c.y) AS y,
       CASE WHEN p.x IS NOT NULL THEN 'geocode' WHEN c.x IS NOT NULL THEN 'address'
            ELSE 'none' END AS origin,
       support
FROM placed p LEFT JOIN commonest c ON c.address = CASE WHEN p.x IS NULL THEN p.address END
