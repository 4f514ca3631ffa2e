-- uses: order_images
WITH stays AS (
    SELECT * FROM order_images
    WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY id ORDER BY entry_id, row_no)
), moves AS (
    SELECT order_status AS from_status, lead(order_status) OVER w AS to_status,
           (epoch_us(lead(executed_at) OVER w) - epoch_us(executed_at)) / 1e6 AS duration
    FROM stays
    WINDOW w AS (PARTITION BY id ORDER BY entry_id, row_no)
)
SELECT from_status, to_status, count(*) AS transitions, avg(duration) AS mean_seconds,
       list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
       max(duration) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
