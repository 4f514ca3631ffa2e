-- uses: sold_lines
WITH totals AS (
    SELECT province_id, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS units,
           coalesce(sum(line_amount), 0)::DECIMAL(18, 2) AS amount
    FROM sold_lines WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT province_id,
       (row_number() OVER (PARTITION BY province_id ORDER BY units DESC, amount DESC, sku_id))::INTEGER
           AS place,
       province_name, sku_id, sku_name, units, amount
FROM totals
JOIN province_info USING (province_id)
LEFT JOIN sku_info USING (sku_id)
QUALIFY place <= 10
