-- uses: order_records
SELECT * EXCLUDE (line_no, line) FROM order_records
