-- uses: sales_with_buyers
SELECT * FROM sales_with_buyers
WHERE dt = DATE '2019-03-04'
  AND list_has_all([lower(t) FOR t IN regexp_extract_all(sku_name, '[\p{L}\p{Nd}]+')],
                   ['smart', 'phone'])
