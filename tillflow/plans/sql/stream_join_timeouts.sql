-- uses: order_messages, line_messages, arrival_pairs
SELECT 'order' AS side, msg_id, id AS order_id, NULL AS order_detail_id, arrived_at
FROM order_messages WHERE msg_id NOT IN (SELECT order_msg_id FROM arrival_pairs)
UNION ALL
SELECT 'line', msg_id, order_id, order_detail_id, arrived_at
FROM line_messages WHERE msg_id NOT IN (SELECT msg_id FROM arrival_pairs)
