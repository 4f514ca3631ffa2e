-- uses: current_lines
SELECT order_detail_id, order_id, sku_id, sku_name, img_url, sku_price, sku_num, line_amount, msg_id
FROM current_lines
