-- uses: startups
SELECT mid, min(ts) AS first_ts, min(log_date) AS first_date,
       first(ch ORDER BY ts, log_id) AS first_ch, max(ts) AS last_ts,
       last(vs ORDER BY ts, log_id) AS last_vs, last(uid ORDER BY ts, log_id) AS last_uid,
       count(DISTINCT log_date) AS active_days
FROM startups
GROUP BY mid
