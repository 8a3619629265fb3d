SELECT matrix_id, row_no::INT AS row_no, list(entries[row_no + 1] ORDER BY col_no) AS entries
FROM (SELECT matrix_id, unnest(range(max(len(entries)))) AS row_no
      FROM matrix_columns GROUP BY matrix_id)
JOIN matrix_columns USING (matrix_id)
GROUP BY matrix_id, row_no
