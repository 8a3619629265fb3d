SELECT DISTINCT ON (id) id, x, y, file_id
FROM (
    SELECT id, x, y, NULL::BIGINT AS file_id, NULL::BIGINT AS line_no FROM located_geocodes
    UNION ALL
    SELECT id, TRY_CAST(fields[4] AS DOUBLE), TRY_CAST(fields[5] AS DOUBLE), file_id, line_no
    FROM delivered_lines
    WHERE len(fields) = 5
      AND regexp_full_match(fields[4] || ';' || fields[5] || ';',
                            '( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *;){2}')
)
WHERE id IS NOT NULL AND abs(x) < 10000 AND abs(y) < 10000
ORDER BY id, file_id DESC NULLS LAST, line_no DESC, x, y
