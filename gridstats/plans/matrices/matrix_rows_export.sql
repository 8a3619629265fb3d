SELECT matrix_id, row_no, len(entries)::INT AS entry_count, entries FROM adjacency_rows
