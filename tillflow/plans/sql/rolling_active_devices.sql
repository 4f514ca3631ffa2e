-- uses: daily_active
WITH calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM daily_active
)
SELECT c.log_date, count(DISTINCT mid) FILTER (d.log_date = c.log_date) AS dau,
       count(DISTINCT mid) FILTER (d.log_date >= c.log_date - 6) AS wau,
       count(DISTINCT mid) AS mau, dau / nullif(mau, 0) AS stickiness
FROM calendar c
LEFT JOIN daily_active d ON d.log_date BETWEEN c.log_date - 29 AND c.log_date
GROUP BY c.log_date
