-- uses: live_alerts, current_orders
WITH accounts AS (
    SELECT uid, min(window_end) AS first_alert_ts, count(DISTINCT mid) AS devices
    FROM (SELECT mid, window_end, unnest(uids) AS uid FROM live_alerts)
    GROUP BY uid
)
SELECT uid, first_alert_ts, devices, count(id) AS orders_after,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount_after
FROM accounts
LEFT JOIN current_orders ON user_id = uid AND epoch_ms(create_time) >= first_alert_ts
GROUP BY ALL
