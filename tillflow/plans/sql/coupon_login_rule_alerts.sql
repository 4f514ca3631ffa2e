WITH claims AS (
    SELECT DISTINCT e.mid, e.uid, e.ts, s.ts AS login_ts
    FROM event_logs e
    ASOF JOIN startup_logs s ON s.mid = e.mid AND s.uid = e.uid AND e.ts >= s.ts
    WHERE evid = 'coupon'
), blind AS (
    SELECT * FROM claims c
    WHERE NOT EXISTS (SELECT 1 FROM event_logs e
                      WHERE evid = 'clickItem' AND e.mid = c.mid AND e.uid = c.uid
                        AND e.ts BETWEEN c.login_ts AND c.ts)
)
SELECT t.mid || '_' || (t.ts // 60000) AS alert_id, t.mid, t.ts,
       list_sort(list_distinct(list(b.uid))) AS uids, min(b.login_ts) AS first_login_ts
FROM blind t
JOIN blind b ON b.mid = t.mid AND b.ts <= t.ts AND b.login_ts >= t.ts - 300000
GROUP BY t.mid, t.ts
HAVING len(uids) >= 3
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY t.ts DESC) = 1
