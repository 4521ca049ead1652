-- uses: stg_orders, fact_orders
SELECT order_id, o.user_id, o.status, o.created_at, count(item_id) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT seller_key) AS seller_count,
    coalesce(sum(total_amount), 0) AS goods_amount,
    coalesce(o.shipping_fee, 0)::DECIMAL(10, 2) AS shipping_fee,
    goods_amount + coalesce(o.shipping_fee, 0) AS order_amount
FROM stg_orders AS o LEFT JOIN fact_orders USING (order_id)
GROUP BY order_id, o.user_id, o.status, o.created_at, o.shipping_fee
