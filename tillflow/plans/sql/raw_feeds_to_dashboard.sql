-- uses: request_logs, inserted_orders
WITH days AS (
    SELECT DISTINCT log_date, mid, min(log_date) OVER (PARTITION BY mid) AS first_date
    FROM request_logs WHERE topic = 'startup' AND mid IS NOT NULL
), devices AS (
    SELECT log_date AS report_date, count(*) AS dau, count(*) FILTER (log_date = first_date) AS new_mid
    FROM days GROUP BY 1
), amounts AS (
    SELECT create_date AS report_date, sum(total_amount)::DECIMAL(18, 2) AS order_amount
    FROM inserted_orders GROUP BY 1
)
SELECT report_date, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, order_amount
FROM devices FULL JOIN amounts USING (report_date)
