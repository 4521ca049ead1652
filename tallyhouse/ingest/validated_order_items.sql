-- uses: extract_changed_order_items
SELECT *, TIMESTAMP '2025-02-01 01:00:00' AS _loaded_at
FROM extract_changed_order_items
WHERE quantity > 0 AND unit_price > 0
