-- uses: daily_active
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM daily_active
