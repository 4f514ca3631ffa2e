-- uses: distinct_events
WITH claimed AS (
    SELECT mid, window_start, window_start + 300000 AS window_end,
           list_sort(list_distinct(list(uid))) AS uids,
           list_sort(list_distinct(list(itemid))) AS item_ids
    FROM (
        SELECT mid, uid, itemid, (ts // 5000 - unnest(range(60))) * 5000 AS window_start
        FROM distinct_events WHERE evid = 'coupon'
    )
    GROUP BY mid, window_start
    HAVING len(uids) >= 3
)
SELECT c.*, count(*) AS event_count
FROM claimed c
JOIN distinct_events e ON e.mid = c.mid AND e.ts >= c.window_start AND e.ts < c.window_end
GROUP BY ALL
HAVING count(*) FILTER (evid = 'clickItem') = 0
