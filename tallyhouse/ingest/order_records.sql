-- uses: history_records
SELECT file_name, line_no, line, cells['order_id']::BIGINT AS order_id,
    cells['user_id']::BIGINT AS user_id, cells['status'] AS status,
    cells['shipping_fee']::DECIMAL(10, 2) AS shipping_fee,
    cells['payment_method'] AS payment_method, cells['created_at']::TIMESTAMP AS created_at,
    cells['updated_at']::TIMESTAMP AS updated_at
FROM history_records
WHERE table_name = 'orders'
