-- uses: inserted_orders, final_rows
SELECT create_date,
       CASE WHEN row_id IS NULL THEN 'deleted'
            WHEN new_row['order_status'] IN ('2', '3', '4') THEN 'paid'
            WHEN new_row['order_status'] = '1' THEN 'unpaid'
            WHEN new_row['order_status'] = '5' THEN 'cancelled' ELSE 'unknown' END AS outcome,
       count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount
FROM inserted_orders
LEFT JOIN final_rows ON table_name = 'order_info' AND row_id = id
GROUP BY ALL
