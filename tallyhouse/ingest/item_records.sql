-- uses: history_records
SELECT file_name, line_no, line, cells['item_id']::BIGINT AS item_id,
    cells['order_id']::BIGINT AS order_id, cells['product_id']::BIGINT AS product_id,
    cells['quantity']::INT AS quantity, cells['unit_price']::DECIMAL(12, 2) AS unit_price
FROM history_records
WHERE table_name = 'order_items'
