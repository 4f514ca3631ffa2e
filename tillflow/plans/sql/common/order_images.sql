-- uses: row_images
SELECT entry_id, row_no, op, executed_at, new_row['id'] AS id, new_row['user_id'] AS user_id,
       new_row['order_status'] AS order_status,
       CASE WHEN regexp_full_match(new_row['total_amount'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN TRY_CAST(new_row['total_amount'] AS DECIMAL(18, 2)) END AS total_amount,
       CASE WHEN regexp_full_match(new_row['create_time'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(new_row['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
       CASE WHEN regexp_full_match(new_row['expire_time'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(new_row['expire_time'], '%Y-%m-%d %H:%M:%S') END AS expire_time
FROM row_images
WHERE table_name = 'order_info' AND op IN ('INSERT', 'UPDATE') AND new_row['id'] IS NOT NULL
