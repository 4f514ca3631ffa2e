-- uses: current_orders
SELECT create_date, create_hour, count(*) AS orders, sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM current_orders
GROUP BY ALL
