-- uses: order_messages, current_orders
SELECT user_id, first(id ORDER BY create_time, id) AS true_order_id,
       first(id ORDER BY arrival, id) AS arrived_order_id,
       min(create_time) AS true_create_time,
       first(create_time ORDER BY arrival, id) AS arrived_create_time,
       true_create_time::DATE <> arrived_create_time::DATE AS date_changes
FROM current_orders
JOIN (SELECT id, min(arrived_at) AS arrival FROM order_messages GROUP BY id) USING (id)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING true_order_id <> arrived_order_id
