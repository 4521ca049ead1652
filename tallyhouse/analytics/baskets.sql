-- uses: sold_items
SELECT DISTINCT order_id, product_id FROM sold_items
