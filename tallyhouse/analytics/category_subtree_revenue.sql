-- uses: sold_items
WITH RECURSIVE chains AS (
    SELECT category_id AS node, category_id AS ancestor, parent_id, [category_id] AS visited
    FROM shop_categories
    UNION ALL
    SELECT node, above.category_id, above.parent_id, list_append(visited, above.category_id)
    FROM chains JOIN shop_categories AS above ON above.category_id = chains.parent_id
    WHERE NOT list_contains(visited, above.category_id)
), roots AS (
    SELECT node AS category_id, ancestor AS root_id, len(visited)::INT - 1 AS depth
    FROM chains ANTI JOIN shop_categories ON shop_categories.category_id = chains.parent_id
), totals AS (
    SELECT ancestor AS category_id, count(DISTINCT product_id) AS product_count,
        coalesce(sum(amount) FILTER (node = ancestor), 0) AS own_revenue,
        coalesce(sum(amount), 0) AS subtree_revenue, count(DISTINCT order_id) AS subtree_orders
    FROM chains
    LEFT JOIN shop_products ON shop_products.category_id = node
    LEFT JOIN sold_items USING (product_id)
    GROUP BY ancestor
)
SELECT * EXCLUDE (parent_id)
FROM shop_categories LEFT JOIN roots USING (category_id) JOIN totals USING (category_id)
