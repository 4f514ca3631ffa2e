-- uses: shop_changes
SELECT *, map(col_names, col_values) AS new_row, map(old_names, old_values) AS old_row
FROM shop_changes
QUALIFY row_number() OVER (PARTITION BY entry_id, row_no) = 1
