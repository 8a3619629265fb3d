WITH datasets AS (
    SELECT 'cards' AS dataset, count(*) AS row_count,
           ['id', 'addresstext', 'createddatetime', 'applicantlocation'] AS names,
           [count(id), count(addresstext), count(createddatetime),
            count(applicantlocation)] AS filled
    FROM cards
    UNION ALL
    SELECT 'addresses', count(*), ['id', 'address', 'translated_address', 'longitude', 'latitude'],
           [count(id), count(nullif(address, '')), count(nullif(translated_address, '')),
            count(nullif(longitude, '')), count(nullif(latitude, ''))]
    FROM geocodes
    UNION ALL
    SELECT 'cells', count(*), ['minx', 'maxx', 'miny', 'maxy'],
           [count(nullif(minx, '')), count(nullif(maxx, '')),
            count(nullif(miny, '')), count(nullif(maxy, ''))]
    FROM grid_cells
    UNION ALL
    SELECT 'daily', count(*), ['count', 'datetime'], [count(*), count(day)]
    FROM (SELECT DISTINCT datetime::DATE AS day FROM city_sufferer_cards)
)
SELECT dataset, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS null_count
FROM datasets
