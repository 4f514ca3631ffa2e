-- uses: startups
WITH firsts AS (
    SELECT mid, log_date AS cohort_date, ch FROM startups
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, log_id) = 1
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date, ch) AS cohort_size FROM firsts
)
SELECT cohort_date, c.ch, (log_date - cohort_date)::INTEGER AS day_offset, cohort_size,
       count(DISTINCT mid) AS retained, retained / cohort_size AS rate
FROM cohorts c
JOIN startups USING (mid)
GROUP BY 1, 2, 3, 4
