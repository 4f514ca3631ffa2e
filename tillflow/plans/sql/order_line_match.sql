-- uses: current_orders, current_lines
SELECT coalesce(o.id, l.order_id) AS order_id, order_detail_id,
       CASE WHEN o.id IS NULL THEN 'line_only' WHEN order_detail_id IS NULL THEN 'order_only'
            ELSE 'matched' END AS match_status,
       user_id, create_time, total_amount, sku_id, sku_price
FROM current_orders o
FULL JOIN current_lines l ON l.order_id = o.id
