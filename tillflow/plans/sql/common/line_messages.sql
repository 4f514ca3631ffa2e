SELECT *, CAST(sku_price * sku_num AS DECIMAL(18, 2)) AS line_amount
FROM (
    SELECT id AS order_detail_id, order_id, sku_id, sku_name, img_url, msg_id,
           CASE WHEN regexp_full_match(order_price, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN TRY_CAST(order_price AS DECIMAL(18, 2)) END AS sku_price,
           CASE WHEN regexp_full_match(sku_num, '[0-9]{1,4}')
                THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM order_detail
)
