-- uses: current_orders
SELECT create_date, ts IS NOT NULL AS attributed, ch, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT create_date, total_amount, ts, ch
    FROM current_orders
    LEFT JOIN startup_logs
           ON uid = user_id AND ts BETWEEN epoch_ms(create_time) - 604800000 AND epoch_ms(create_time)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, log_id DESC) = 1
)
GROUP BY ALL
