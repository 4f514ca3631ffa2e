-- uses: basket_contents
WITH counts AS (
    SELECT sku_id, count(*) AS n FROM basket_contents GROUP BY sku_id
), pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS baskets
    FROM basket_contents a
    JOIN basket_contents b ON b.order_id = a.order_id AND b.sku_id <> a.sku_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT p.sku_id,
       (row_number() OVER (PARTITION BY p.sku_id ORDER BY baskets DESC, other_sku_id))::INTEGER AS place,
       other_sku_id, baskets, baskets / own.n AS confidence,
       confidence / (other.n / (SELECT count(DISTINCT order_id) FROM basket_contents)) AS lift
FROM pairs p
JOIN counts own ON own.sku_id = p.sku_id
JOIN counts other ON other.sku_id = p.other_sku_id
QUALIFY place <= 5
