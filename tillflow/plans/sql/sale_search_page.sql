-- uses: search_matches
SELECT order_detail_id, order_id, user_id, sku_id, user_gender, user_age, user_level, sku_price,
       m.sku_name, sku_tm_id, dt, count(*) OVER () AS total
FROM search_matches m
LEFT JOIN sku_info USING (sku_id)
ORDER BY order_detail_id
LIMIT 10
