-- uses: startups, daily_active
WITH timely AS (
    SELECT * FROM startups
    WHERE make_timestamp(epoch_us(arrived_at))::DATE <= log_date
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) = 1
)
SELECT log_date, mid, CASE WHEN t.ts IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       t.ts AS old_ts, t.log_hour AS old_hour,
       d.log_id AS new_log_id, d.ts AS new_ts, d.log_hour AS new_hour
FROM daily_active d
LEFT JOIN timely t USING (log_date, mid)
WHERE t.log_id IS DISTINCT FROM d.log_id
