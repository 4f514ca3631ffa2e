-- uses: sold_lines
SELECT (3 - grouping(sku_category1_id) - grouping(sku_category2_id)
          - grouping(sku_category3_id))::INTEGER AS depth,
       sku_category1_id, sku_category2_id, sku_category3_id,
       count(*) AS sales, coalesce(sum(sku_num), 0)::BIGINT AS units,
       coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS amount, count(DISTINCT user_id) AS buyers
FROM sold_lines
LEFT JOIN sku_info USING (sku_id)
GROUP BY ROLLUP (sku_category1_id, sku_category2_id, sku_category3_id)
HAVING count(*) > 0
