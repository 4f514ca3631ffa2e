-- uses: distinct_events, sold_lines
WITH carts AS (
    SELECT uid, itemid, count(*) AS adds, max(ts) AS last_add_ts FROM distinct_events
    WHERE evid = 'addCart' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
)
SELECT uid, itemid, adds, last_add_ts, count(order_detail_id) > 0 AS bought_before
FROM carts
LEFT JOIN sold_lines ON user_id = uid AND sku_id = itemid
WHERE last_add_ts <= (SELECT max(ts) FROM event_logs) - 86400000
GROUP BY uid, itemid, adds, last_add_ts
HAVING count(*) FILTER (epoch_ms(create_time) >= last_add_ts) = 0
