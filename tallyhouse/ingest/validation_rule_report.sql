-- uses: quarantine_history_rows, history_records
-- The catalogue's keys are unique and its required columns filled, so only a price can fail there.
WITH rule_sets(table_name, rules) AS (
    VALUES
        ('users', ['not_null user_id', 'not_null email', 'unique user_id']),
        ('sellers', ['not_null seller_id', 'not_null email', 'unique seller_id']),
        ('products', ['not_null product_id', 'not_null seller_id', 'not_null base_price',
            'positive base_price', 'unique product_id']),
        ('categories', ['not_null category_id', 'not_null name', 'unique category_id']),
        ('orders', ['not_null order_id', 'not_null user_id', 'not_null status', 'value_in status',
            'value_in payment_method', 'unique order_id']),
        ('order_items', ['not_null item_id', 'not_null order_id', 'not_null product_id',
            'not_null quantity', 'not_null unit_price', 'positive quantity', 'positive unit_price'])
), listed AS (
    SELECT table_name, generate_subscripts(rules, 1)::INT AS rule_no,
        split_part(unnest(rules), ' ', 1) AS rule_name,
        split_part(unnest(rules), ' ', 2) AS column_name
    FROM rule_sets
), rejections AS (
    SELECT table_name, rule_name, column_name, count(*) AS n
    FROM quarantine_history_rows GROUP BY ALL
    UNION ALL
    SELECT 'products', 'positive', 'base_price', count(*) FROM shop_products WHERE base_price <= 0
), sizes AS (
    SELECT table_name, count(*) AS total FROM history_records GROUP BY ALL
    UNION ALL SELECT 'sellers', count(*) FROM shop_sellers
    UNION ALL SELECT 'products', count(*) FROM shop_products
    UNION ALL SELECT 'categories', count(*) FROM shop_categories
)
SELECT listed.*, coalesce(n, 0) AS rejected_rows,
    (coalesce(total, 0) - sum(coalesce(n, 0)) OVER (PARTITION BY table_name ORDER BY rule_no))
        ::BIGINT AS remaining_rows
FROM listed
LEFT JOIN rejections USING (table_name, rule_name, column_name)
LEFT JOIN sizes USING (table_name)
