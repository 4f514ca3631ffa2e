SELECT entry_id, table_name, op, make_timestamp(epoch_us(executed_at)) AS executed_at,
       CAST(row_no AS INTEGER) AS row_no,
       list_sort(list_distinct([c.col_name FOR c IN coalesce(change.after_cols, [])])) AS col_names,
       [[c.col_value FOR c IN change.after_cols IF c.col_name = n][-1] FOR n IN col_names]
           AS col_values,
       list_distinct([c.col_name FOR c IN coalesce(change.before_cols, [])]) AS old_names,
       [[c.col_value FOR c IN change.before_cols IF c.col_name = n][-1] FOR n IN old_names]
           AS old_values
FROM (
    SELECT *, unnest(row_changes) AS change, generate_subscripts(row_changes, 1) AS row_no
    FROM binlog_entries
    WHERE entry_type = 'ROWDATA' AND db_name = 'shop'
)
