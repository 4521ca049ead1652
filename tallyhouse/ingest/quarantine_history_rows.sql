-- uses: user_records, order_records, item_records, valid_statuses, valid_payment_methods
WITH tested AS (
    SELECT 'users' AS table_name, file_name, line_no, line, 'user_id' AS key_name, user_id AS id,
        CASE
            WHEN user_id IS NULL THEN ['not_null', 'user_id']
            WHEN email IS NULL THEN ['not_null', 'email']
        END AS broken
    FROM user_records
    UNION ALL
    SELECT 'orders', file_name, line_no, line, 'order_id', order_id,
        CASE
            WHEN order_id IS NULL THEN ['not_null', 'order_id']
            WHEN user_id IS NULL THEN ['not_null', 'user_id']
            WHEN status IS NULL THEN ['not_null', 'status']
            WHEN status NOT IN (FROM valid_statuses) THEN ['value_in', 'status']
            WHEN coalesce(payment_method, '') NOT IN (FROM valid_payment_methods)
                THEN ['value_in', 'payment_method']
        END
    FROM order_records
    UNION ALL
    SELECT 'order_items', file_name, line_no, line, NULL, NULL,
        CASE
            WHEN item_id IS NULL THEN ['not_null', 'item_id']
            WHEN order_id IS NULL THEN ['not_null', 'order_id']
            WHEN product_id IS NULL THEN ['not_null', 'product_id']
            WHEN quantity IS NULL THEN ['not_null', 'quantity']
            WHEN unit_price IS NULL THEN ['not_null', 'unit_price']
            WHEN quantity <= 0 THEN ['positive', 'quantity']
            WHEN unit_price <= 0 THEN ['positive', 'unit_price']
        END
    FROM item_records
)
SELECT table_name, file_name, line_no, line, broken[1] AS rule_name, broken[2] AS column_name
FROM tested
WHERE broken IS NOT NULL
UNION ALL
SELECT table_name, file_name, line_no, line, 'unique', key_name
FROM tested
WHERE broken IS NULL AND key_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY file_name, line_no) > 1
