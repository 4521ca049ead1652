-- uses: stg_orders, stg_order_items, validated_orders, validated_order_items
WITH new_orders AS (
    FROM (FROM stg_orders UNION ALL FROM validated_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _loaded_at DESC, updated_at DESC, user_id DESC, status DESC, shipping_fee DESC,
            payment_method DESC, created_at DESC
    ) = 1
), new_items AS (
    FROM (SELECT * EXCLUDE (line_total) FROM stg_order_items UNION ALL FROM validated_order_items)
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY _loaded_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
    ) = 1
)
SELECT * EXCLUDE (_loaded_at) FROM new_items JOIN new_orders USING (order_id)
