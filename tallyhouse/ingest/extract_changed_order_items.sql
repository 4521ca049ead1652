-- uses: extract_changed_orders
SELECT * FROM shop_order_items SEMI JOIN extract_changed_orders USING (order_id)
