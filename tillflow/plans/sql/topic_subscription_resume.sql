WITH arrivals AS (
    SELECT topic, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM (
        SELECT 'startup_logs' AS topic, arrived_at FROM startup_logs
        UNION ALL SELECT 'event_logs', arrived_at FROM event_logs
        UNION ALL SELECT 'order_info', arrived_at FROM order_info
        UNION ALL SELECT 'order_detail', arrived_at FROM order_detail
        UNION ALL SELECT 'user_info', arrived_at FROM user_info
    )
)
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS messages,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM arrivals
WHERE arrived_at >= TIMESTAMP '2019-02-12'
GROUP BY ALL
