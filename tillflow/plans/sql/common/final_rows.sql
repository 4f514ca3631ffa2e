-- uses: row_writes
SELECT * FROM row_writes
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY entry_id DESC, row_no DESC) = 1
    AND op <> 'DELETE'
