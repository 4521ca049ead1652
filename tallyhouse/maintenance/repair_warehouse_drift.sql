-- uses: fact_orders, valid_statuses, valid_payment_methods
WITH good_orders AS (
    FROM shop_orders
    WHERE status IN (FROM valid_statuses) AND payment_method IN (FROM valid_payment_methods)
), good_items AS (
    FROM shop_order_items WHERE quantity > 0 AND unit_price > 0
), new_orders AS (
    FROM good_orders
    UNION ALL
    SELECT * EXCLUDE (_loaded_at) FROM stg_orders ANTI JOIN good_orders USING (order_id)
    WHERE order_id IN (SELECT order_id FROM shop_orders) OR NOT EXISTS (FROM shop_orders)
), new_items AS (
    FROM good_items
    UNION ALL
    SELECT * EXCLUDE (line_total, _loaded_at)
    FROM stg_order_items ANTI JOIN good_items USING (item_id)
    WHERE item_id IN (SELECT item_id FROM shop_order_items) OR NOT EXISTS (FROM shop_order_items)
), lines_after AS (
    SELECT item_id, status, quantity * unit_price::DECIMAL(38, 2) AS amount,
        row(order_id, user_id, product_id, quantity, unit_price, shipping_fee, status,
            payment_method, created_at) AS line
    FROM new_items JOIN new_orders USING (order_id)
), lines_before AS (
    SELECT item_id, status, total_amount AS amount,
        row(order_id, user_key, product_key, quantity, unit_price, shipping_fee, status,
            payment_method, order_created_at) AS line
    FROM fact_orders
)
SELECT coalesce(b.item_id, a.item_id) AS order_item_key,
    CASE WHEN b.item_id IS NULL THEN 'inserted' WHEN a.item_id IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_type,
    b.status AS old_status, a.status AS new_status, b.amount AS old_amount, a.amount AS new_amount
FROM lines_before AS b FULL JOIN lines_after AS a ON a.item_id = b.item_id
WHERE b.line IS DISTINCT FROM a.line
