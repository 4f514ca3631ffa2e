-- uses: current_orders
SELECT user_id, (max(max(create_date)) OVER () - max(create_date))::INTEGER AS recency_days,
       count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount
FROM current_orders
WHERE user_id IS NOT NULL
GROUP BY user_id
