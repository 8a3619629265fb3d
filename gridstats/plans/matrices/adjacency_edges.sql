SELECT matrix_id, row_no::INT AS v1, col_no::INT AS v2, weight
FROM matrix_entries
WHERE weight > 0 AND NOT isnan(weight)
