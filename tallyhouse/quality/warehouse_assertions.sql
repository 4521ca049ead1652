-- uses: dim_sellers, fact_key_violations, unaccepted_value_violations
WITH columns(model, column_name, must_be_unique, cells) AS (
    SELECT 'stg_orders', 'order_id', true, list(order_id::VARCHAR) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'user_id', false, list(user_id) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'status', false, list(status) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'item_id', true, list(item_id) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'order_id', false, list(order_id) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'quantity', false, list(quantity) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'unit_price', false, list(unit_price) FROM stg_order_items
    UNION ALL SELECT 'stg_users', 'user_id', true, list(user_id) FROM stg_users
    UNION ALL SELECT 'stg_users', 'email', true, list(email) FROM stg_users
    UNION ALL SELECT 'stg_products', 'product_id', true, list(product_id) FROM stg_products
    UNION ALL SELECT 'dim_date', 'date_key', true, list(date_key) FROM dim_date
    UNION ALL SELECT 'dim_users', 'user_key', true, list(user_key) FROM dim_users
    UNION ALL SELECT 'dim_products', 'product_key', true, list(product_key) FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'seller_key', true, list(seller_key) FROM dim_sellers
    UNION ALL SELECT 'fact_orders', 'order_item_key', true, list(order_item_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'user_key', false, list(user_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'product_key', false, list(product_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'date_key', false, list(date_key) FROM fact_orders
), counted AS (
    SELECT model, column_name, 'not_null' AS assertion,
        coalesce(len(cells) - list_count(cells), 0) AS failures
    FROM columns
    UNION ALL
    SELECT model, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(cells)) IF n > 1]), 0)
    FROM columns
    WHERE must_be_unique
    UNION ALL
    SELECT 'stg_orders', 'status', 'accepted_values', count(*)
    FROM unaccepted_value_violations
    WHERE column_name = 'status'
    UNION ALL
    SELECT 'fact_orders', column_name, 'relationships', count(from_field)
    FROM (VALUES ('user_key'), ('product_key'), ('date_key')) AS keys(column_name)
    LEFT JOIN fact_key_violations USING (column_name)
    GROUP BY column_name
)
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM counted
