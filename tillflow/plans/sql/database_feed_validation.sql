WITH fields AS (
    SELECT 'order_info' AS feed, msg_id, id,
           unnest(['create_time', 'total_amount', 'user_id', 'consignee_tel']) AS field_name,
           unnest([create_time, total_amount, user_id, consignee_tel]) AS raw_value
    FROM order_info
    UNION ALL
    SELECT 'order_detail', msg_id, id, unnest(['order_id', 'order_price', 'sku_num']),
           unnest([order_id, order_price, sku_num])
    FROM order_detail
    UNION ALL
    SELECT 'user_info', msg_id, id, 'birthday', birthday FROM user_info
)
SELECT feed, msg_id, field_name, id,
       CASE WHEN coalesce(raw_value, '') = '' THEN 'missing' ELSE 'malformed' END AS reason, raw_value
FROM fields
WHERE coalesce(raw_value, '') = '' OR NOT CASE
    WHEN field_name = 'create_time'
        THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             AND try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    WHEN field_name = 'birthday'
        THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') AND TRY_CAST(raw_value AS DATE) IS NOT NULL
    WHEN field_name IN ('total_amount', 'order_price')
        THEN regexp_full_match(raw_value, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
    WHEN field_name = 'sku_num' THEN regexp_full_match(raw_value, '[0-9]{1,4}')
    ELSE true END
