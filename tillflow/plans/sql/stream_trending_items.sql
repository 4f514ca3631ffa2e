-- uses: distinct_events
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, itemid))::INTEGER AS place,
       itemid, count(*) AS clicks
FROM (
    SELECT itemid, epoch_ms((ts // 900000 - unnest(range(4))) * 900000) AS window_start
    FROM distinct_events WHERE evid = 'clickItem' AND itemid IS NOT NULL
)
GROUP BY window_start, itemid
QUALIFY place <= 10
