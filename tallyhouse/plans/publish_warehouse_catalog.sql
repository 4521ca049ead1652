-- uses: dim_users, rpt_daily_revenue, rpt_product_performance, rpt_seller_ranking
WITH counts AS (
    SELECT 'stg_orders' AS model, count(*) AS n, count(COLUMNS(*)) FROM stg_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS model, count(*) AS n, count(COLUMNS(*)) FROM stg_order_items
    UNION ALL BY NAME
    SELECT 'stg_users' AS model, count(*) AS n, count(COLUMNS(*)) FROM stg_users
    UNION ALL BY NAME
    SELECT 'stg_products' AS model, count(*) AS n, count(COLUMNS(*)) FROM stg_products
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, count(*) AS n, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_users' AS model, count(*) AS n, count(COLUMNS(*)) FROM dim_users
    UNION ALL BY NAME
    SELECT 'dim_products' AS model, count(*) AS n, count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'dim_sellers' AS model, count(*) AS n, count(COLUMNS(*)) FROM dim_sellers
    UNION ALL BY NAME
    SELECT 'fact_orders' AS model, count(*) AS n, count(COLUMNS(*)) FROM fact_orders
    UNION ALL BY NAME
    SELECT 'rpt_daily_revenue' AS model, count(*) AS n, count(COLUMNS(*)) FROM rpt_daily_revenue
    UNION ALL BY NAME
    SELECT 'rpt_product_performance' AS model, count(*) AS n, count(COLUMNS(*))
    FROM rpt_product_performance
    UNION ALL BY NAME
    SELECT 'rpt_seller_ranking' AS model, count(*) AS n, count(COLUMNS(*)) FROM rpt_seller_ranking
)
SELECT if(model LIKE 'stg%', 'staging', 'analytics') AS schema_name, model,
    if(model LIKE 'stg%', 'view', 'table') AS kind, column_name, n AS row_count,
    n - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, n)) INTO NAME column_name VALUE filled)
