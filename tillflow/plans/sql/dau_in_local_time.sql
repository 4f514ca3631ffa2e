WITH clocks AS (
    SELECT time_zone, mid, timezone(time_zone, timezone('UTC', epoch_ms(ts))) AS shown
    FROM startup_logs, unnest(['Asia/Shanghai', 'America/New_York']) zones(time_zone)
    WHERE mid IS NOT NULL
), days AS (
    SELECT time_zone, mid, shown::DATE AS log_date, strftime(min(shown), '%H') AS log_hour,
           min(log_date) OVER (PARTITION BY time_zone, mid) AS first_date
    FROM clocks GROUP BY time_zone, mid, log_date
)
SELECT time_zone, log_date, log_hour, count(*) AS devices,
       count(*) FILTER (log_date = first_date) AS new_devices,
       (sum(count(*)) OVER (PARTITION BY time_zone, log_date))::BIGINT AS day_total
FROM days
GROUP BY time_zone, log_date, log_hour
