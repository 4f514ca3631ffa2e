-- uses: sold_lines
SELECT dt, lower(word) AS token, order_detail_id, count(*)::INTEGER AS occurrences,
       min(place)::INTEGER AS first_position
FROM (
    SELECT dt, order_detail_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(sku_name, '[\p{L}\p{Nd}]+') AS words FROM sold_lines)
)
GROUP BY ALL
