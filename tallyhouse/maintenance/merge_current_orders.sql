-- uses: stg_orders, validated_orders
SELECT b.*, CASE
    WHEN t.order_id IS NULL THEN 'inserted'
    WHEN (b.user_id, b.status, b.shipping_fee, b.payment_method, b.created_at, b.updated_at)
        IS DISTINCT FROM
        (t.user_id, t.status, t.shipping_fee, t.payment_method, t.created_at, t.updated_at)
        THEN 'updated'
    ELSE 'reloaded'
END AS change_type
FROM validated_orders AS b LEFT JOIN stg_orders AS t ON b.order_id = t.order_id
UNION ALL
SELECT *, 'untouched' FROM stg_orders ANTI JOIN validated_orders USING (order_id)
