-- uses: current_orders, current_lines
SELECT *, (total_amount - line_total)::DECIMAL(18, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference IS NULL THEN 'unknown'
            WHEN difference = 0 THEN 'equal' WHEN difference < 0 THEN 'total_lower'
            ELSE 'total_higher' END AS verdict
FROM (
    SELECT o.id AS order_id, total_amount, count(order_detail_id) AS line_count,
           CASE WHEN count(line_amount) = count(*) THEN sum(line_amount)::DECIMAL(18, 2) END
               AS line_total
    FROM current_orders o
    LEFT JOIN current_lines l ON l.order_id = o.id
    GROUP BY o.id, total_amount
)
