-- uses: order_messages, line_messages
WITH gaps AS (
    SELECT min(l.arrived_at)::DATE AS arrival_date,
           min(abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at))) AS gap
    FROM line_messages l
    LEFT JOIN order_messages o ON o.id = l.order_id
    GROUP BY order_detail_id
)
SELECT arrival_date, wait_seconds, count(*) AS line_count,
       count(*) FILTER (gap <= wait_seconds::BIGINT * 1000000) AS matched_lines,
       matched_lines / line_count AS share
FROM (SELECT *, unnest([5, 30, 60, 300, 3600, 86400]) AS wait_seconds FROM gaps)
GROUP BY arrival_date, wait_seconds
