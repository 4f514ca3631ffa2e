-- uses: current_lines
SELECT DISTINCT order_id, sku_id FROM current_lines
WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
