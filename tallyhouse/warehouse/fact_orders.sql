-- uses: stg_orders, stg_order_items
SELECT item_id AS order_item_key, item_id, order_id, user_id AS user_key,
    product_id AS product_key, seller_id AS seller_key,
    strftime(stg_orders.created_at, '%Y%m%d')::INT AS date_key, quantity, unit_price, shipping_fee,
    line_total AS total_amount, status, payment_method, stg_orders.created_at AS order_created_at
FROM stg_order_items JOIN stg_orders USING (order_id) LEFT JOIN shop_products USING (product_id)
