-- uses: current_orders, user_messages
SELECT create_date, profile_known, user_level, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT create_date, o.user_id, total_amount, u.msg_id IS NOT NULL AS profile_known, user_level
    FROM current_orders o
    LEFT JOIN user_messages u ON u.user_id = o.user_id AND u.arrived_at <= o.create_time
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.arrived_at DESC, u.msg_id DESC) = 1
)
GROUP BY ALL
