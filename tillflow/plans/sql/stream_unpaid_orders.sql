-- uses: order_images
WITH inserted AS (
    SELECT * FROM order_images WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id, row_no) = 1
), payments AS (
    SELECT id, min(executed_at) AS paid_at FROM order_images
    WHERE op = 'UPDATE' AND order_status = '2' GROUP BY id
)
SELECT id AS order_id, user_id, total_amount, expire_time, paid_at
FROM inserted
LEFT JOIN payments USING (id)
WHERE order_status = '1'
  AND epoch_us(expire_time) < (SELECT max(epoch_us(executed_at)) FROM binlog_entries)
  AND (paid_at IS NULL OR paid_at > expire_time)
