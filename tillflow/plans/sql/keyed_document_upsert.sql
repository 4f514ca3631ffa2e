SELECT mid || '_' || (ts // 60000) AS doc_id, log_id, mid, uid, itemid, ts
FROM event_logs
WHERE evid = 'coupon'
QUALIFY mid IS NULL
     OR row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at DESC, log_id DESC) = 1
