SELECT mid, window_end,
       list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
       list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
       list(evid ORDER BY ts, log_id) FILTER (evid IS NOT NULL) AS events
FROM (SELECT *, (ts // 5000 + unnest(range(1, 7))) * 5000 AS window_end FROM event_logs)
WHERE mid IS NOT NULL
GROUP BY mid, window_end
HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
