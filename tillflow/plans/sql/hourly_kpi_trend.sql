-- uses: startups, daily_active
WITH hours AS (
    SELECT log_date, printf('%02d', unnest(range(24))) AS log_hour
    FROM (SELECT DISTINCT log_date FROM startups)
), figures AS (
    SELECT log_date, log_hour,
           (SELECT count(*) FROM startups s
            WHERE s.log_date = h.log_date AND s.log_hour = h.log_hour) AS launches,
           (SELECT count(DISTINCT mid) FROM startups s
            WHERE s.log_date = h.log_date AND s.log_hour = h.log_hour) AS active_devices,
           (SELECT count(DISTINCT mid) FROM startups s
            WHERE s.log_date = h.log_date AND s.log_hour <= h.log_hour) AS cumulative_dau,
           (SELECT count(*) FROM daily_active d
            WHERE d.log_date = h.log_date AND d.log_hour = h.log_hour AND is_new) AS new_devices
    FROM hours h
)
SELECT t.*,
       (t.launches - y.launches) / nullif(y.launches, 0) AS launches_change,
       (t.active_devices - y.active_devices) / nullif(y.active_devices, 0) AS active_change,
       (t.cumulative_dau - y.cumulative_dau) / nullif(y.cumulative_dau, 0) AS cumulative_change,
       (t.new_devices - y.new_devices) / nullif(y.new_devices, 0) AS new_change
FROM figures t
LEFT JOIN figures y ON y.log_date = t.log_date - 1 AND y.log_hour = t.log_hour
