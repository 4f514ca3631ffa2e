-- uses: row_images, inserted_orders
WITH latest AS (
    SELECT table_name, new_row FROM row_images
    WHERE new_row['id'] IS NOT NULL
      AND (op = 'INSERT' OR (op = 'UPDATE' AND table_name = 'user_info'))
    QUALIFY row_number() OVER (PARTITION BY table_name, new_row['id']
                               ORDER BY entry_id DESC, row_no DESC) = 1
), users AS (
    SELECT new_row['id'] AS user_id, new_row['gender'] AS gender, new_row['user_level'] AS user_level,
           CASE WHEN regexp_full_match(new_row['birthday'], '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(new_row['birthday'] AS DATE) END AS birthday
    FROM latest WHERE table_name = 'user_info'
)
SELECT new_row['id'] AS order_detail_id, o.id AS order_id, order_status, create_time, user_id,
       new_row['sku_id'] AS sku_id, gender AS user_gender,
       CASE WHEN create_date >= birthday THEN ((create_date - birthday) // 365)::INTEGER END
           AS user_age,
       user_level,
       CASE WHEN regexp_full_match(new_row['order_price'], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN TRY_CAST(new_row['order_price'] AS DECIMAL(18, 2)) END AS sku_price,
       new_row['sku_name'] AS sku_name, create_date AS dt
FROM latest l
JOIN inserted_orders o ON o.id = l.new_row['order_id']
LEFT JOIN users USING (user_id)
WHERE l.table_name = 'order_detail'
