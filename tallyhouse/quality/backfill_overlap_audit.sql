-- uses: valid_user_records, valid_order_records, valid_item_records, stg_users, fact_orders
SELECT 'users' AS table_name, user_id AS row_id, count(*) AS record_count, 'duplicate' AS effect
FROM valid_user_records SEMI JOIN stg_users USING (user_id)
GROUP BY user_id
UNION ALL
SELECT 'orders', order_id, count(*), CASE
    WHEN bool_and(
        (r.user_id, r.status, r.shipping_fee, r.payment_method, r.created_at, r.updated_at)
        IS NOT DISTINCT FROM
        (w.user_id, w.status, w.shipping_fee, w.payment_method, w.created_at, w.updated_at)
    ) THEN 'same'
    WHEN bool_or(r.updated_at < w.updated_at) THEN 'older'
    ELSE 'differs'
END
FROM valid_order_records AS r JOIN stg_orders AS w USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'order_items', item_id, count(*), if(bool_and(
    (r.order_id, r.product_id, r.quantity, r.unit_price)
    IS NOT DISTINCT FROM (w.order_id, w.product_id, w.quantity, w.unit_price)
), 'same', 'differs')
FROM valid_item_records AS r JOIN stg_order_items AS w USING (item_id)
GROUP BY item_id
