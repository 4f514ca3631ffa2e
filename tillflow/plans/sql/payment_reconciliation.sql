-- uses: final_rows
WITH texts AS (
    SELECT table_name AS kind, new_row['order_status'] AS order_status,
           new_row['total_amount'] AS amount,
           CASE table_name WHEN 'order_info' THEN row_id ELSE new_row['order_id'] END AS order_id
    FROM final_rows WHERE table_name IN ('order_info', 'payment_info')
    UNION ALL
    SELECT CASE WHEN kind IN ('charge', 'refund') THEN kind ELSE 'other' END, NULL, amount, order_id
    FROM (SELECT DISTINCT * FROM payment_adjustments)
), amounts AS (
    SELECT *, CASE WHEN kind <> 'other' AND regexp_full_match(amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                   THEN TRY_CAST(amount AS DECIMAL(18, 2)) END AS money
    FROM texts
), booked AS (
    SELECT order_id, count(*) AS n, count(money) < n AS unreadable,
           sum(CASE kind WHEN 'refund' THEN -money ELSE money END) AS net
    FROM amounts WHERE kind <> 'order_info' GROUP BY 1
)
SELECT order_id, order_status, money AS total_amount, coalesce(n, 0) AS bookings,
       coalesce(net, 0)::DECIMAL(18, 2) AS net_paid,
       CASE WHEN unreadable THEN 'unreadable'
            WHEN order_status IN ('2', '3', '4') THEN
                CASE WHEN n IS NULL THEN 'no_payment' WHEN money IS NULL THEN 'unreadable'
                     WHEN net < money THEN 'underpaid' WHEN net > money THEN 'overpaid' END
            WHEN net < 0 THEN 'over_refunded'
            WHEN net > 0 THEN
                CASE WHEN kind IS NULL THEN 'no_order' WHEN order_status = '5' THEN 'refund_due'
                     ELSE 'not_marked_paid' END
       END AS finding
FROM (SELECT * FROM amounts WHERE kind = 'order_info')
FULL JOIN booked USING (order_id)
WHERE finding IS NOT NULL
