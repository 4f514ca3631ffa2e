-- uses: current_orders
WITH RECURSIVE tree(id, root_id, depth) AS (
    SELECT id, id, 0 FROM current_orders o
    WHERE NOT EXISTS (SELECT 1 FROM current_orders p WHERE p.id = o.parent_order_id AND p.id <> o.id)
    UNION ALL
    SELECT o.id, t.root_id, t.depth + 1
    FROM tree t JOIN current_orders o ON o.parent_order_id = t.id AND o.id <> t.id
), families AS (
    SELECT root_id, count(*) AS family_orders,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS family_amount
    FROM tree JOIN current_orders USING (id)
    GROUP BY root_id
)
SELECT id AS order_id, root_id, depth, family_orders, family_amount
FROM current_orders
LEFT JOIN tree USING (id)
LEFT JOIN families USING (root_id)
