-- uses: row_images
SELECT *, CASE op WHEN 'DELETE' THEN old_row['id'] ELSE new_row['id'] END AS row_id
FROM row_images
WHERE table_name IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE') AND row_id IS NOT NULL
