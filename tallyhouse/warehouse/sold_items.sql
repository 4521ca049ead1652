SELECT *, quantity * unit_price::DECIMAL(38, 2) AS amount
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE status <> 'cancelled'
