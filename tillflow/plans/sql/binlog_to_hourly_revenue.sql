-- uses: inserted_orders
SELECT create_date, strftime(create_time, '%H') AS create_hour, count(*) AS orders,
       count(user_id) FILTER (place = 1) AS first_orders,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) AS place
    FROM inserted_orders
)
GROUP BY ALL
