-- uses: user_records, order_records, item_records, valid_statuses, valid_payment_methods
WITH audits(table_name, counts) AS (
    SELECT 'users', MAP {
        'user_id primary_key': count(*) - count(DISTINCT user_id),
        'email unique': count(email) - count(DISTINCT email),
        'name not_null': count(*) - count(name),
        'email not_null': count(*) - count(email),
        'gender check': count(*) FILTER (gender NOT IN ('male', 'female', 'other'))
    } FROM user_records
    UNION ALL
    SELECT 'sellers', MAP {
        'seller_id primary_key': count(*) - count(DISTINCT seller_id),
        'email unique': count(email) - count(DISTINCT email),
        'name not_null': count(*) - count(name),
        'email not_null': count(*) - count(email),
        'rating check': count(*) FILTER (rating < 1 OR rating > 5)
    } FROM shop_sellers
    UNION ALL
    SELECT 'categories', MAP {
        'category_id primary_key': count(*) - count(DISTINCT category_id),
        'name not_null': count(*) - count(name),
        'parent_id foreign_key': count(parent_id)
            - count(*) FILTER (parent_id IN (SELECT category_id FROM shop_categories))
    } FROM shop_categories
    UNION ALL
    SELECT 'products', MAP {
        'product_id primary_key': count(*) - count(DISTINCT product_id),
        'seller_id not_null': count(*) - count(seller_id),
        'category_id not_null': count(*) - count(category_id),
        'name not_null': count(*) - count(name),
        'base_price not_null': count(*) - count(base_price),
        'seller_id foreign_key': count(seller_id)
            - count(*) FILTER (seller_id IN (SELECT seller_id FROM shop_sellers)),
        'category_id foreign_key': count(category_id)
            - count(*) FILTER (category_id IN (SELECT category_id FROM shop_categories))
    } FROM shop_products
    UNION ALL
    SELECT 'orders', MAP {
        'order_id primary_key': count(*) - count(DISTINCT order_id),
        'user_id not_null': count(*) - count(user_id),
        'status not_null': count(*) - count(status),
        'user_id foreign_key': count(user_id)
            - count(*) FILTER (user_id IN (SELECT user_id FROM user_records)),
        'status check': count(*) FILTER (status NOT IN (FROM valid_statuses)),
        'payment_method check': count(*) FILTER (payment_method NOT IN (FROM valid_payment_methods))
    } FROM order_records
    UNION ALL
    SELECT 'order_items', MAP {
        'item_id primary_key': count(*) - count(DISTINCT item_id),
        'order_id not_null': count(*) - count(order_id),
        'product_id not_null': count(*) - count(product_id),
        'quantity not_null': count(*) - count(quantity),
        'unit_price not_null': count(*) - count(unit_price),
        'order_id foreign_key': count(order_id)
            - count(*) FILTER (order_id IN (SELECT order_id FROM order_records)),
        'product_id foreign_key': count(product_id)
            - count(*) FILTER (product_id IN (SELECT product_id FROM shop_products)),
        'quantity check': count(*) FILTER (quantity <= 0)
    } FROM item_records
)
SELECT table_name, split_part(unnest(map_keys(counts)), ' ', 1) AS column_name,
    split_part(unnest(map_keys(counts)), ' ', 2) AS constraint_type,
    unnest(map_values(counts)) AS violations
FROM audits
