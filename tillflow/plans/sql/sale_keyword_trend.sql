-- uses: sold_lines
SELECT dt, count(*) AS sales
FROM sold_lines
WHERE list_has_all([lower(t) FOR t IN regexp_extract_all(sku_name, '[\p{L}\p{Nd}]+')],
                   ['smart', 'phone'])
GROUP BY dt
