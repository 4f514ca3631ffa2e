-- uses: startups, distinct_events
WITH launches AS (
    SELECT * FROM startups QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY log_id DESC) = 1
)
SELECT e.log_id, e.mid, e.evid, e.ts, s.log_id AS launch_log_id, s.ch, s.vs,
       e.ts - s.ts AS ms_since_launch
FROM distinct_events e
ASOF LEFT JOIN launches s ON s.mid = e.mid AND e.ts >= s.ts
