-- uses: daily_active
SELECT log_date,
       concat_ws(',', CASE grouping(area) WHEN 0 THEN 'area' END, CASE grouping(os) WHEN 0 THEN 'os' END,
                      CASE grouping(ch) WHEN 0 THEN 'ch' END, CASE grouping(vs) WHEN 0 THEN 'vs' END)
           AS grouped_by,
       area, os, ch, vs, count(*) AS devices, count(*) FILTER (is_new) AS new_devices
FROM daily_active
GROUP BY log_date, CUBE (area, os, ch, vs)
