-- uses: current_orders
WITH placed AS (
    SELECT user_id, coalesce(total_amount, 0) AS amount,
           min(create_date) OVER (PARTITION BY user_id) AS cohort_date,
           (create_date - cohort_date)::INTEGER AS day_offset,
           row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 AS is_first
    FROM current_orders WHERE user_id IS NOT NULL
)
SELECT cohort_date, day_offset,
       (sum(count(*) FILTER (is_first)) OVER (PARTITION BY cohort_date))::BIGINT AS cohort_size,
       count(DISTINCT user_id) AS buyers, count(*) AS orders,
       coalesce(sum(amount) FILTER (is_first), 0)::DECIMAL(18, 2) AS first_revenue,
       coalesce(sum(amount) FILTER (NOT is_first), 0)::DECIMAL(18, 2) AS repeat_revenue,
       (sum(sum(amount)) OVER (PARTITION BY cohort_date ORDER BY day_offset))::DECIMAL(18, 2)
           AS cumulative_revenue
FROM placed
GROUP BY cohort_date, day_offset
