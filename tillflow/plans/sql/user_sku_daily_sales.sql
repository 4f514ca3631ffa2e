-- uses: sales_with_buyers
SELECT dt, user_id, sku_id, user_gender, user_age, user_level, k.sku_name, spu_id, sku_tm_id,
       sku_category1_id, sku_category1_name, sku_category2_id, sku_category2_name,
       sku_category3_id, sku_category3_name,
       coalesce(sum(sku_num), 0)::BIGINT AS sku_num, count(DISTINCT order_id) AS order_count,
       coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS order_amount
FROM sales_with_buyers
LEFT JOIN sku_info k USING (sku_id)
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
