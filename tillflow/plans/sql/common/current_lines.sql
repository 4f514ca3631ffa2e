-- uses: line_messages
SELECT * FROM line_messages
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY msg_id DESC) = 1
