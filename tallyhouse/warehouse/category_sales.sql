-- uses: fact_orders, dim_date, dim_products
SELECT fact_orders.*, dim_date.* EXCLUDE (date_key), category_name
FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_products USING (product_key)
WHERE status <> 'cancelled'
