-- uses: distinct_events, sold_lines
WITH clicks AS (
    SELECT uid, itemid, log_date, min(ts) AS click_ts FROM distinct_events
    WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
), carts AS (
    SELECT *, (SELECT min(ts) FROM distinct_events e
               WHERE evid = 'addCart' AND e.uid = c.uid AND e.itemid = c.itemid
                 AND e.log_date = c.log_date AND e.ts >= c.click_ts) AS cart_ts
    FROM clicks c
), journeys AS (
    SELECT *, EXISTS (SELECT 1 FROM sold_lines s
                      WHERE s.user_id = c.uid AND s.sku_id = c.itemid AND s.dt = c.log_date
                        AND epoch_ms(s.create_time) >= c.cart_ts) AS bought
    FROM carts c
)
SELECT itemid, count(*) AS clicked, count(cart_ts) AS carted, count(*) FILTER (bought) AS ordered,
       ordered / clicked AS conversion
FROM journeys
GROUP BY itemid
