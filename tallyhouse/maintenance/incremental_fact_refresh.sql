-- uses: fact_orders
WITH first_orders AS (
    SELECT DISTINCT ON (order_id) *
    FROM raw_orders
    WHERE _loaded_at < TIMESTAMP '2025-01-18' AND user_id IS NOT NULL
    ORDER BY _loaded_at DESC, updated_at DESC, user_id DESC, status DESC, shipping_fee DESC,
        payment_method DESC, created_at DESC
), first_items AS (
    SELECT DISTINCT ON (item_id) *
    FROM raw_order_items
    WHERE _loaded_at < TIMESTAMP '2025-01-18' AND order_id IS NOT NULL AND quantity > 0
        AND unit_price > 0
    ORDER BY _loaded_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
), first_build AS (
    SELECT * EXCLUDE (_loaded_at) FROM first_items JOIN first_orders USING (order_id)
)
SELECT f.*, CASE
    WHEN b.item_id IS NULL THEN 'inserted'
    WHEN (f.order_id, f.user_key, f.product_key, f.quantity, f.unit_price, f.shipping_fee, f.status,
        f.payment_method, f.order_created_at)
        IS DISTINCT FROM
        (b.order_id, b.user_id, b.product_id, b.quantity, b.unit_price, b.shipping_fee, b.status,
        b.payment_method, b.created_at)
        THEN 'updated'
    ELSE 'unchanged'
END AS change_type
FROM fact_orders AS f LEFT JOIN first_build AS b ON f.item_id = b.item_id
