-- uses: arrival_pairs
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_name, dt
FROM arrival_pairs
WHERE is_best
