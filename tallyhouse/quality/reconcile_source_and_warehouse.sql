-- uses: stg_orders, stg_order_items, extract_changed_orders
WITH paired AS (
    SELECT 'orders' AS table_name, s.order_id AS shop_id, w.order_id AS warehouse_id,
        s.order_id AS shop_order,
        concat_ws(',',
            if(s.user_id IS DISTINCT FROM w.user_id, 'user_id', NULL),
            if(s.status IS DISTINCT FROM w.status, 'status', NULL),
            if(s.shipping_fee IS DISTINCT FROM w.shipping_fee, 'shipping_fee', NULL),
            if(s.payment_method IS DISTINCT FROM w.payment_method, 'payment_method', NULL),
            if(s.created_at IS DISTINCT FROM w.created_at, 'created_at', NULL),
            if(s.updated_at IS DISTINCT FROM w.updated_at, 'updated_at', NULL)
        ) AS differences
    FROM shop_orders AS s FULL JOIN stg_orders AS w ON s.order_id = w.order_id
    UNION ALL
    SELECT 'order_items', s.item_id, w.item_id, s.order_id,
        concat_ws(',',
            if(s.order_id IS DISTINCT FROM w.order_id, 'order_id', NULL),
            if(s.product_id IS DISTINCT FROM w.product_id, 'product_id', NULL),
            if(s.quantity IS DISTINCT FROM w.quantity, 'quantity', NULL),
            if(s.unit_price IS DISTINCT FROM w.unit_price, 'unit_price', NULL)
        )
    FROM shop_order_items AS s FULL JOIN stg_order_items AS w ON s.item_id = w.item_id
)
SELECT table_name, coalesce(shop_id, warehouse_id) AS row_id,
    CASE
        WHEN warehouse_id IS NULL THEN 'missing_in_warehouse'
        WHEN shop_id IS NULL THEN 'missing_in_source'
        ELSE 'differs'
    END AS finding,
    if(finding = 'differs', differences, NULL) AS differing_columns,
    coalesce(shop_order IN (SELECT order_id FROM extract_changed_orders), false) AS in_next_extract
FROM paired
WHERE differences <> ''
