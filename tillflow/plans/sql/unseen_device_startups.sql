-- uses: startups
SELECT log_id, log_date, mid, uid, ts
FROM startups
QUALIFY min(epoch_us(arrived_at)) OVER (PARTITION BY log_date, mid)
        >= epoch_us(TIMESTAMP '2019-03-04 12:00:00')
