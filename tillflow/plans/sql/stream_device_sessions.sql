-- uses: distinct_events
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, true) AS opens
    FROM distinct_events WHERE mid IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mid ORDER BY ts) AS session_no FROM marked
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (evid = 'clickItem') AS clicks, count(*) FILTER (evid = 'addCart') AS carts,
       count(*) FILTER (evid = 'coupon') AS coupons, count(DISTINCT uid) AS accounts
FROM numbered
GROUP BY mid, session_no
