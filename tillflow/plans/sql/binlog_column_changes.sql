-- uses: row_images
WITH cells AS (
    SELECT *, old_row[col_name] AS was, new_row[col_name] AS becomes
    FROM (SELECT *, unnest(list_distinct(col_names || old_names)) AS col_name FROM row_images)
    WHERE op = 'UPDATE' AND table_name IS NOT NULL
)
SELECT executed_at::DATE AS change_date, table_name, col_name, count(*) AS changes,
       count(*) FILTER (coalesce(was, '') = '' AND becomes <> '') AS filled,
       count(*) FILTER (coalesce(becomes, '') = '' AND was <> '') AS cleared
FROM cells
WHERE was IS DISTINCT FROM becomes
GROUP BY ALL
