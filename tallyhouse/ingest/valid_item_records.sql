-- uses: item_records
SELECT * EXCLUDE (line_no, line)
FROM item_records
WHERE item_id IS NOT NULL AND quantity > 0 AND unit_price > 0
