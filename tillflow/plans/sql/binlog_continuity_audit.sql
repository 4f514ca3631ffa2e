-- uses: row_writes
WITH chained AS (
    SELECT *, CASE WHEN op <> 'INSERT' THEN old_row END AS seen,
           lag(CASE WHEN op <> 'DELETE' THEN new_row END)
               OVER (PARTITION BY table_name, row_id ORDER BY entry_id, row_no) AS expected
    FROM row_writes
), compared AS (
    SELECT *, list_sort(map_keys(seen)) <> list_sort(map_keys(expected)) AS reshaped,
           len([n FOR n IN map_keys(seen)
                IF map_contains(expected, n) AND seen[n] IS DISTINCT FROM expected[n]]) > 0 AS stale
    FROM chained
)
SELECT executed_at::DATE AS change_date, table_name, count(*) AS writes,
       count(seen) FILTER (expected IS NULL) AS unknown_rows,
       count(expected) FILTER (seen IS NULL) AS repeated_inserts,
       count(*) FILTER (stale) AS stale_images, count(*) FILTER (reshaped) AS schema_changes
FROM compared
GROUP BY ALL
