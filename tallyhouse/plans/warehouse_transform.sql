-- uses: dim_users, rpt_daily_revenue, rpt_product_performance, rpt_seller_ranking
SELECT 'stg_order_items' AS model, 'staging' AS layer, count(*) AS row_count,
    sum(line_total) AS amount
FROM stg_order_items
UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL FROM stg_orders
UNION ALL SELECT 'stg_users', 'staging', count(*), NULL FROM stg_users
UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
UNION ALL SELECT 'dim_date', 'marts', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_users', 'marts', count(*), NULL FROM dim_users
UNION ALL SELECT 'dim_products', 'marts', count(*), NULL FROM dim_products
UNION ALL SELECT 'dim_sellers', 'marts', count(*), NULL FROM dim_sellers
UNION ALL SELECT 'fact_orders', 'marts', count(*), sum(total_amount) FROM fact_orders
UNION ALL SELECT 'rpt_daily_revenue', 'reports', count(*), sum(gross_revenue) FROM rpt_daily_revenue
UNION ALL
SELECT 'rpt_product_performance', 'reports', count(*), sum(total_revenue)
FROM rpt_product_performance
UNION ALL
SELECT 'rpt_seller_ranking', 'reports', count(*), sum(total_revenue) FROM rpt_seller_ranking
