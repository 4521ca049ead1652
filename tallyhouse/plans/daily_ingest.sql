-- uses: validated_orders, validated_order_items
SELECT table_name, extracted AS extracted_rows, extracted - kept AS rejected_rows,
    kept AS loaded_rows,
    CASE WHEN table_name LIKE 'order%' OR kept = 0 THEN earlier + kept ELSE kept END AS staged_rows
FROM (
    SELECT 'users' AS table_name, count(*) AS extracted, count(*) AS kept,
        (SELECT count(*) FROM raw_users) AS earlier
    FROM shop_users
    UNION ALL SELECT 'sellers', count(*), count(*), 0 FROM shop_sellers
    UNION ALL SELECT 'categories', count(*), count(*), 0 FROM shop_categories
    UNION ALL SELECT 'products', count(*), count(*) FILTER (base_price > 0), 0 FROM shop_products
    UNION ALL
    SELECT 'orders', count(*), (SELECT count(*) FROM validated_orders),
        (SELECT count(*) FROM raw_orders)
    FROM extract_changed_orders
    UNION ALL
    SELECT 'order_items', count(*), (SELECT count(*) FROM validated_order_items),
        (SELECT count(*) FROM raw_order_items)
    FROM extract_changed_order_items
)
