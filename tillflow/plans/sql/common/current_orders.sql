-- uses: order_messages
SELECT * FROM order_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1
