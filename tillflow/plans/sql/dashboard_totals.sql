-- uses: daily_active, current_orders
SELECT 'dau' AS id, 'Active devices' AS name, CAST(count(*) AS DECIMAL(18, 2)) AS value
FROM daily_active WHERE log_date = DATE '2019-03-04'
UNION ALL
SELECT 'new_mid', 'New devices', CAST(count(*) AS DECIMAL(18, 2))
FROM daily_active WHERE log_date = DATE '2019-03-04' AND is_new
UNION ALL
SELECT 'order_amount', 'Order amount', CAST(sum(total_amount) AS DECIMAL(18, 2))
FROM current_orders WHERE create_date = DATE '2019-03-04'
