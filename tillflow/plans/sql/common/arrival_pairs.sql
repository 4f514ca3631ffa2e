-- uses: order_messages, line_messages
SELECT l.*, o.msg_id AS order_msg_id, o.order_status, o.create_time, o.user_id,
       o.create_date AS dt, greatest(l.arrived_at, o.arrived_at) AS matched_at,
       row_number() OVER (PARTITION BY order_detail_id ORDER BY l.msg_id DESC, o.msg_id DESC) = 1
           AS is_best
FROM line_messages l
JOIN order_messages o ON o.id = l.order_id
WHERE abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
