-- uses: current_orders
SELECT id, province_id, consignee, order_comment,
       substring(consignee_tel, 1, 4) || '*******' AS consignee_tel,
       order_status, payment_way, user_id, img_url, total_amount, expire_time, delivery_address,
       create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
       create_date, create_hour,
       CAST(user_id IS NOT NULL
            AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1
            AS INTEGER) AS order_flag
FROM current_orders
