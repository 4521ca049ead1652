-- uses: dim_users, dim_products, dim_sellers, dim_date, fact_orders, revenue_anomaly_check
WITH observations AS (
    SELECT 'row_count' AS check_name, 'dim_users' AS subject, count(*) AS observed FROM dim_users
    UNION ALL SELECT 'row_count', 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'row_count', 'dim_sellers', count(*) FROM dim_sellers
    UNION ALL SELECT 'row_count', 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'row_count', 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'null_keys', 'user_key', count(*) - count(user_key) FROM fact_orders
    UNION ALL SELECT 'null_keys', 'product_key', count(*) - count(product_key) FROM fact_orders
    UNION ALL SELECT 'null_keys', 'date_key', count(*) - count(date_key) FROM fact_orders
), checks AS (
    SELECT *, if((observed = 0) = (check_name = 'row_count'), 'fail', 'pass') AS outcome
    FROM observations
)
SELECT * FROM checks
UNION ALL
SELECT 'revenue_anomaly', 'fact_orders', NULL, CASE
    WHEN EXISTS (FROM checks WHERE outcome = 'fail') THEN 'blocked'
    ELSE coalesce((SELECT if(is_anomaly, 'warn', 'pass') FROM revenue_anomaly_check), 'skipped')
END
