WITH logs AS (
    SELECT topic, log_id, mid, epoch_ms(ts)::DATE AS log_date,
           make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
           epoch_us(arrived_at) // 1000 - ts AS delay, count(*) AS copies
    FROM (
        SELECT 'startup' AS topic, log_id, mid, ts, arrived_at FROM startup_logs
        UNION ALL
        SELECT 'event', log_id, mid, ts, arrived_at FROM event_logs
    )
    GROUP BY ALL
)
SELECT topic, log_date, sum(copies)::BIGINT AS deliveries, count(*) AS logs,
       count(*) FILTER (mid IS NULL) AS no_device,
       count(*) FILTER (arrival_date > log_date) AS after_midnight,
       list_sort(list(delay))[(count(*) + 1) // 2] AS p50_delay_ms,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM logs
GROUP BY topic, log_date
