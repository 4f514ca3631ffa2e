-- uses: final_rows
SELECT table_name, row_id, entry_id, op, col_names, col_values FROM final_rows
