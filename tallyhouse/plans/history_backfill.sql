-- uses: valid_user_records, valid_order_records, valid_item_records
SELECT table_name, records AS records_read, records - valid AS invalid_rows,
    valid - written AS repeated_rows, written AS written_rows, earlier + written AS staged_rows
FROM (
    SELECT 'users' AS table_name, count(*) AS valid, count(DISTINCT email) AS written,
        (SELECT count(*) FROM user_records) AS records, (SELECT count(*) FROM raw_users) AS earlier
    FROM valid_user_records
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT order_id), (SELECT count(*) FROM order_records),
        (SELECT count(*) FROM raw_orders)
    FROM valid_order_records
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT item_id), (SELECT count(*) FROM item_records),
        (SELECT count(*) FROM raw_order_items)
    FROM valid_item_records
)
