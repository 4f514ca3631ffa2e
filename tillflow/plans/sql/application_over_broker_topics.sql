-- uses: request_logs, row_images, order_images, inserted_orders
WITH devices AS (
    SELECT DISTINCT log_date, mid FROM request_logs WHERE topic = 'startup' AND mid IS NOT NULL
), placed AS (
    SELECT create_date FROM inserted_orders
), sold AS (
    SELECT arg_max(o.create_time, (l.entry_id, l.row_no, o.entry_id, o.row_no))::DATE AS dt
    FROM row_images l
    JOIN order_images o ON o.id = l.new_row['order_id']
    WHERE l.table_name = 'order_detail' AND l.op = 'INSERT' AND l.new_row['id'] IS NOT NULL
      AND o.op = 'INSERT' AND o.create_time IS NOT NULL
      AND abs(epoch_us(l.executed_at) - epoch_us(o.executed_at)) <= 300000000
    GROUP BY l.new_row['id']
), actions AS (
    SELECT * FROM request_logs WHERE topic = 'event'
), alerts AS (
    SELECT DISTINCT mid, window_end // 60000 AS minute
    FROM (SELECT *, (ts // 5000 + unnest(range(1, 7))) * 5000 AS window_end FROM actions)
    WHERE mid IS NOT NULL
    GROUP BY mid, window_end
    HAVING count(DISTINCT uid) FILTER (evid = 'coupon') >= 3
       AND count(*) FILTER (evid = 'clickItem') = 0
), stored(report_date, figure) AS (
    SELECT log_date, 'dau' FROM devices
    UNION ALL SELECT create_date, 'orders' FROM placed
    UNION ALL SELECT dt, 'sales' FROM sold
    UNION ALL SELECT epoch_ms(minute * 60000)::DATE, 'alerts' FROM alerts
)
SELECT report_date, count(*) FILTER (figure = 'dau') AS dau,
       count(*) FILTER (figure = 'orders') AS orders, count(*) FILTER (figure = 'sales') AS sales,
       count(*) FILTER (figure = 'alerts') AS alerts
FROM stored
GROUP BY report_date
