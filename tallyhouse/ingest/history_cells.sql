-- One row per record and cell position. A cell is null where the line has ended.
WITH layouts(table_name, names, kinds) AS (
    VALUES
        ('users', ['user_id', 'name', 'email', 'phone', 'city', 'gender', 'created_at'],
            ['id', 'text', 'text', 'text', 'text', 'text', 'time']),
        ('orders', ['order_id', 'user_id', 'status', 'shipping_fee', 'payment_method',
            'created_at', 'updated_at'], ['id', 'id', 'text', 'fee', 'text', 'time', 'time']),
        ('order_items', ['item_id', 'order_id', 'product_id', 'quantity', 'unit_price'],
            ['id', 'id', 'id', 'count', 'price'])
), lines AS (
    SELECT 'users' AS table_name, * FROM users_csv
    UNION ALL SELECT 'orders', * FROM orders_csv
    UNION ALL SELECT 'order_items', * FROM order_items_csv
), cells AS (
    SELECT lines.*, unnest(names) AS column_name, unnest(kinds) AS kind,
        regexp_replace(
            unnest(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)[:len(names)]),
            '^"(.*)"$', '\1'
        ) AS cell
    FROM lines JOIN layouts USING (table_name)
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT *,
    CASE WHEN CASE kind
        WHEN 'text' THEN cell <> ''
        WHEN 'id' THEN cell SIMILAR TO '-?\d+'
            AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'count' THEN cell SIMILAR TO '-?\d+'
            AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'fee' THEN cell SIMILAR TO '-?[\d.]+'
            AND try_cast(cell AS DECIMAL(10, 2)) IS NOT NULL
        WHEN 'price' THEN cell SIMILAR TO '-?[\d.]+'
            AND try_cast(cell AS DECIMAL(12, 2)) IS NOT NULL
        ELSE cell SIMILAR TO '[\d-]{10} [\d:]{8}'
            AND try_cast(cell AS TIMESTAMP) IS NOT NULL
    END THEN cell END AS valid_cell
FROM cells
