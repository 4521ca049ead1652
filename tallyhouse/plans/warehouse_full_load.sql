-- uses: valid_statuses, valid_payment_methods, stg_products, dim_date
WITH extracted AS (
    FROM shop_orders WHERE greatest(created_at, updated_at) >= TIMESTAMP '1970-01-01'
), kept_orders AS (
    FROM extracted
    WHERE status IN (FROM valid_statuses) AND payment_method IN (FROM valid_payment_methods)
), kept_items AS (
    FROM shop_order_items SEMI JOIN extracted USING (order_id) WHERE quantity > 0 AND unit_price > 0
), kept_products AS (
    FROM stg_products WHERE base_price > 0
), lines AS (
    FROM kept_items JOIN kept_orders USING (order_id)
), known_lines AS (
    FROM lines JOIN kept_products USING (product_id)
), counts(names, row_count) AS (
    SELECT ['raw_users', 'stg_users', 'dim_users'], count(*) FROM shop_users
    UNION ALL SELECT ['raw_sellers', 'dim_sellers'], count(*) FROM shop_sellers
    UNION ALL SELECT ['raw_categories'], count(*) FROM shop_categories
    UNION ALL SELECT ['raw_products', 'stg_products', 'dim_products'], count(*) FROM kept_products
    UNION ALL SELECT ['raw_orders', 'stg_orders'], count(*) FROM kept_orders
    UNION ALL SELECT ['raw_order_items', 'stg_order_items'], count(*) FROM kept_items
    UNION ALL SELECT ['dim_date'], count(*) FROM dim_date
    UNION ALL SELECT ['fact_orders'], count(*) FROM lines
    UNION ALL
    SELECT ['rpt_daily_revenue'], count(DISTINCT (full_date, category_name, status, payment_method))
    FROM known_lines JOIN dim_date ON full_date = created_at::DATE
    WHERE status <> 'cancelled'
    UNION ALL
    SELECT ['rpt_product_performance'], count(DISTINCT product_id)
    FROM known_lines
    WHERE status <> 'cancelled'
    UNION ALL
    SELECT ['rpt_seller_ranking'], count(DISTINCT (seller_id, category_name))
    FROM known_lines SEMI JOIN shop_sellers USING (seller_id)
)
SELECT table_name, CASE table_name[:3]
    WHEN 'raw' THEN 'raw' WHEN 'stg' THEN 'staging' WHEN 'rpt' THEN 'reports' ELSE 'marts'
END AS layer, row_count
FROM (SELECT unnest(names) AS table_name, row_count FROM counts)
