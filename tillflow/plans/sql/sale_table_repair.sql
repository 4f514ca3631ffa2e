-- uses: arrival_pairs, sold_lines
SELECT order_detail_id,
       CASE WHEN s.dt IS NULL THEN 'inserted' WHEN r.dt IS NULL THEN 'removed' ELSE 'replaced' END
           AS action,
       s.dt AS old_dt, r.dt AS new_dt, r.order_id, r.order_status, r.sku_price
FROM (SELECT * FROM arrival_pairs WHERE is_best) s
FULL JOIN sold_lines r USING (order_detail_id)
WHERE (s.order_id, s.order_status, s.create_time, s.user_id, s.sku_id, s.sku_name, s.sku_price)
      IS DISTINCT FROM
      (r.order_id, r.order_status, r.create_time, r.user_id, r.sku_id, r.sku_name, r.sku_price)
