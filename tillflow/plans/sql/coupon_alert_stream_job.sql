-- uses: live_alerts
SELECT mid || '_' || (window_end // 60000) AS alert_id, mid, uids, item_ids, events,
       window_end AS ts
FROM live_alerts
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY window_end DESC) = 1
