-- uses: request_logs
SELECT mid || '_' || (window_end // 60000) AS alert_id, mid,
       list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
       list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
       list(evid ORDER BY e.ts, request_id) FILTER (evid IS NOT NULL) AS events,
       window_end AS ts
FROM (SELECT *, (ts // 5000 + unnest(range(1, 7))) * 5000 AS window_end FROM request_logs) e
WHERE topic = 'event' AND mid IS NOT NULL
GROUP BY mid, window_end
HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY window_end DESC) = 1
