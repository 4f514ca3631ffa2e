-- uses: current_orders, current_lines
SELECT l.*, o.order_status, o.create_time, o.user_id, o.province_id, o.create_date AS dt
FROM current_lines l
JOIN current_orders o ON o.id = l.order_id
