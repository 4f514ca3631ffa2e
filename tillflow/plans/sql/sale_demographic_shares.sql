-- uses: sales_with_buyers
SELECT dt, dimension, bucket, count(*) AS sales,
       count(*) / sum(count(*)) OVER (PARTITION BY dt, dimension) AS share,
       coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS amount
FROM (
    SELECT dt, line_amount, unnest(['age', 'gender', 'level']) AS dimension,
           unnest([CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age <= 30 THEN '20_to_30'
                        WHEN user_age > 30 THEN 'over_30' ELSE 'unknown' END,
                   CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END,
                   coalesce(user_level, 'unknown')]) AS bucket
    FROM sales_with_buyers
)
GROUP BY dt, dimension, bucket
