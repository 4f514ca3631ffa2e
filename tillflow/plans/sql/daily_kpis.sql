-- uses: daily_active, current_orders
WITH devices AS (
    SELECT log_date AS report_date, count(*) AS dau, count(*) FILTER (is_new) AS new_devices
    FROM daily_active GROUP BY 1
), ordered AS (
    SELECT create_date AS report_date, count(*) AS orders, count(DISTINCT user_id) AS buyers,
           sum(total_amount)::DECIMAL(18, 2) AS revenue
    FROM current_orders GROUP BY 1
)
SELECT report_date, coalesce(dau, 0) AS dau, coalesce(new_devices, 0) AS new_devices,
       coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers, revenue
FROM devices FULL JOIN ordered USING (report_date)
