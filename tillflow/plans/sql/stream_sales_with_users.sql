-- uses: arrival_pairs, user_messages
SELECT order_detail_id, order_id, p.user_id, sku_id, sku_price, dt, matched_at,
       gender AS user_gender,
       CASE WHEN dt >= birthday THEN ((dt - birthday) // 365)::INTEGER END AS user_age, user_level
FROM arrival_pairs p
LEFT JOIN user_messages u ON u.user_id = p.user_id AND u.arrived_at <= p.matched_at
WHERE is_best
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY u.arrived_at DESC, u.msg_id DESC) = 1
