-- uses: fact_orders
WITH orders_then AS (
    SELECT DISTINCT ON (order_id) *
    FROM raw_orders
    WHERE _loaded_at < TIMESTAMP '2024-12-01' AND user_id IS NOT NULL
    ORDER BY _loaded_at DESC, updated_at DESC, user_id DESC, status DESC, shipping_fee DESC,
        payment_method DESC, created_at DESC
), items_then AS (
    SELECT DISTINCT ON (item_id) *
    FROM raw_order_items
    WHERE _loaded_at < TIMESTAMP '2024-12-01' AND item_id IS NOT NULL AND order_id IS NOT NULL
        AND quantity > 0 AND unit_price > 0
    ORDER BY _loaded_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
), lines AS (
    SELECT order_id, status, created_at, quantity * unit_price::DECIMAL(38, 2) AS was, 0 AS stands
    FROM items_then JOIN orders_then USING (order_id)
    UNION ALL
    SELECT order_id, status, order_created_at, 0, total_amount FROM fact_orders
)
SELECT full_date, sum(was) AS revenue_then, sum(stands) AS revenue_now,
    sum(stands - was) AS difference, count(*) FILTER (was = 0) AS orders_added,
    count(*) FILTER (stands = 0) AS orders_removed
FROM (
    SELECT created_at::DATE AS full_date, order_id, sum(was) AS was, sum(stands) AS stands
    FROM lines
    WHERE status = 'delivered' AND created_at < TIMESTAMP '2024-12-01'
    GROUP BY ALL
)
GROUP BY ALL
