-- uses: current_orders
SELECT left(phone, 4) || '*******' AS masked_tel, list_sort(list(DISTINCT user_id)) AS user_ids,
       count(DISTINCT user_id) AS accounts, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT *, regexp_replace(consignee_tel, '[^0-9]', '', 'g') AS phone FROM current_orders)
WHERE user_id IS NOT NULL AND length(phone) >= 7
GROUP BY phone
HAVING accounts >= 3
