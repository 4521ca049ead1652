-- uses: extract_changed_orders, valid_statuses, valid_payment_methods
SELECT *, TIMESTAMP '2025-02-01 01:00:00' AS _loaded_at
FROM extract_changed_orders
WHERE status IN (FROM valid_statuses) AND payment_method IN (FROM valid_payment_methods)
