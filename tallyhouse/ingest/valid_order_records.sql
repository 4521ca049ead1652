-- uses: order_records, valid_statuses
SELECT * EXCLUDE (file_name, line_no, line)
    REPLACE (coalesce(shipping_fee, 0)::DECIMAL(10, 2) AS shipping_fee)
FROM order_records
WHERE order_id IS NOT NULL AND status IN (FROM valid_statuses)
