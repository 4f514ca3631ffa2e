WITH claimed AS (
    SELECT width, mid, (ts // 5000 - step) * 5000 AS window_start
    FROM (SELECT *, unnest([5, 30, 300]) AS width FROM event_logs WHERE evid = 'coupon'),
         unnest(range(width // 5)) steps(step)
    GROUP BY ALL
    HAVING count(DISTINCT uid) >= 3
), flagged AS (
    SELECT DISTINCT width, mid FROM claimed c
    WHERE mid IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM event_logs e
        WHERE evid = 'clickItem' AND e.mid = c.mid
          AND e.ts >= window_start AND e.ts < window_start + width * 1000)
)
SELECT width || 's' AS rule, count(mid) AS flagged_devices, count(is_abuse) AS reviewed,
       count(*) FILTER (is_abuse = 1) AS confirmed, confirmed / nullif(reviewed, 0) AS "precision",
       confirmed / nullif((SELECT count(*) FROM device_reviews WHERE is_abuse = 1), 0) AS recall
FROM (VALUES (5), (30), (300)) widths(width)
LEFT JOIN flagged USING (width)
LEFT JOIN device_reviews USING (mid)
GROUP BY width
