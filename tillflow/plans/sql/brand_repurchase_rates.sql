-- uses: sold_lines
SELECT month_start, sku_category1_id, sku_tm_id, count(*) AS buyers,
       count(*) FILTER (purchases >= 2) AS repeat_buyers, repeat_buyers / buyers AS rate
FROM (
    SELECT date_trunc('month', dt)::DATE AS month_start, sku_category1_id, sku_tm_id, user_id,
           count(DISTINCT order_id) AS purchases
    FROM sold_lines JOIN sku_info USING (sku_id)
    WHERE user_id IS NOT NULL AND sku_category1_id IS NOT NULL AND sku_tm_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY 1, 2, 3
