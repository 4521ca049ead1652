-- uses: valid_item_records
SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY item_id))::INT AS item_seq,
    TIMESTAMP '2025-02-01 01:00:00' AS _loaded_at
FROM (
    SELECT DISTINCT ON (item_id) * EXCLUDE (file_name)
    FROM valid_item_records
    ORDER BY ALL NULLS FIRST
)
