-- uses: valid_order_records
SELECT DISTINCT ON (order_id) *, TIMESTAMP '2025-02-01 01:00:00' AS _loaded_at
FROM valid_order_records
ORDER BY ALL NULLS FIRST
