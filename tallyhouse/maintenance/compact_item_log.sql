(
    SELECT DISTINCT ON (item_id) *
    FROM raw_order_items
    WHERE _loaded_at < TIMESTAMP '2025-01-01' AND item_id IS NOT NULL AND order_id IS NOT NULL
        AND quantity > 0 AND unit_price > 0
    ORDER BY _loaded_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
)
UNION
SELECT * FROM raw_order_items WHERE _loaded_at >= TIMESTAMP '2025-01-01'
