-- uses: row_writes, inserted_orders
WITH writes AS (
    SELECT *, row_id AS id FROM row_writes WHERE table_name = 'order_info'
), statuses AS (
    SELECT id, w.new_row, w.executed_at AS updated_at
    FROM writes w JOIN inserted_orders o USING (id)
    WHERE (w.entry_id, w.row_no) = (o.entry_id, o.row_no)
       OR (w.op = 'UPDATE' AND (w.entry_id, w.row_no) > (o.entry_id, o.row_no))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY w.entry_id DESC, w.row_no DESC) = 1
), endings AS (
    SELECT id, arg_max(op, (entry_id, row_no)) = 'DELETE' AS deleted FROM writes GROUP BY id
)
SELECT id, user_id, total_amount, create_time, create_date,
       (user_id IS NOT NULL
        AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1)::INTEGER
           AS order_flag,
       new_row['order_status'] AS order_status,
       CASE WHEN regexp_full_match(new_row['operate_time'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(new_row['operate_time'], '%Y-%m-%d %H:%M:%S') END AS operate_time,
       new_row['tracking_no'] AS tracking_no, updated_at, deleted
FROM inserted_orders JOIN statuses USING (id) JOIN endings USING (id)
