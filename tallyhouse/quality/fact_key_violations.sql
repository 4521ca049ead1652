-- uses: fact_orders, dim_users, dim_products, dim_date
SELECT order_item_key, column_name,
    if(from_field IS NULL, 'not_null', 'relationships') AS assertion, from_field
FROM (
    SELECT order_item_key, 'user_key' AS column_name, user_key AS from_field
    FROM fact_orders ANTI JOIN dim_users USING (user_key)
    UNION ALL
    SELECT order_item_key, 'product_key', product_key
    FROM fact_orders ANTI JOIN dim_products USING (product_key)
    UNION ALL
    SELECT order_item_key, 'date_key', date_key FROM fact_orders ANTI JOIN dim_date USING (date_key)
)
