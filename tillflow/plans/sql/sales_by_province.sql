-- uses: current_orders
SELECT p.province_id, p.province_name, count(o.id) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM province_info p
FULL JOIN current_orders o ON o.province_id = p.province_id
GROUP BY ALL
