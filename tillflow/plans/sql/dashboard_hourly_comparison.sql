-- uses: daily_active, current_orders
WITH facts(metric, fact_date, hour_of_day, amount) AS (
    SELECT 'dau', log_date, log_hour, 1 FROM daily_active
    UNION ALL
    SELECT 'order_amount', create_date, create_hour, total_amount FROM current_orders
    UNION ALL
    SELECT unnest(['dau', 'order_amount']), NULL, printf('%02d', range), NULL FROM range(24)
)
SELECT metric, hour_of_day,
       coalesce(sum(amount) FILTER (fact_date = DATE '2019-03-04'), 0)::DECIMAL(18, 2) AS today,
       coalesce(sum(amount) FILTER (fact_date = DATE '2019-03-03'), 0)::DECIMAL(18, 2) AS yesterday
FROM facts
GROUP BY ALL
