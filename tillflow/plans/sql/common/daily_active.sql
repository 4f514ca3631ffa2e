-- uses: startups
SELECT *, log_date = min(log_date) OVER (PARTITION BY mid) AS is_new
FROM startups
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_id) = 1
