SELECT *, CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour
FROM (
    SELECT * EXCLUDE (total_amount, create_time, expire_time, operate_time, arrived_at),
           CASE WHEN regexp_full_match(total_amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN TRY_CAST(total_amount AS DECIMAL(18, 2)) END AS total_amount,
           CASE WHEN regexp_full_match(COLUMNS('.*_time$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(COLUMNS('.*_time$'), '%Y-%m-%d %H:%M:%S') END AS "\0",
           make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM order_info
)
WHERE create_time IS NOT NULL
