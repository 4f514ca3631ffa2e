-- uses: search_matches
WITH buckets(dimension, bucket, sales) AS (
    SELECT 'age', CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age <= 30 THEN '20_to_30'
                       WHEN user_age > 30 THEN 'over_30' ELSE 'unknown' END, 1
    FROM search_matches
    UNION ALL
    SELECT 'gender', CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END, 1
    FROM search_matches
    UNION ALL SELECT 'age', unnest(['under_20', '20_to_30', 'over_30', 'unknown']), 0
    UNION ALL SELECT 'gender', unnest(['M', 'F', 'unknown']), 0
)
SELECT dimension, bucket, sum(sales)::BIGINT AS sales,
       sum(sales) / nullif((SELECT count(*) FROM search_matches), 0) AS share
FROM buckets
GROUP BY dimension, bucket
