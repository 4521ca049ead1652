-- uses: stg_orders, stg_order_items
SELECT report, CASE
    WHEN order_id NOT IN (SELECT order_id FROM stg_orders) THEN 'no_order'
    WHEN report <> 'rpt_seller_ranking' AND status IS NULL THEN 'no_status'
    WHEN report <> 'rpt_seller_ranking' AND status = 'cancelled' THEN 'cancelled'
    WHEN seller_id IS NULL THEN 'unknown_product'
    WHEN report = 'rpt_seller_ranking' AND seller_id NOT IN (SELECT seller_id FROM shop_sellers)
        THEN 'unknown_seller'
    WHEN report = 'rpt_daily_revenue' AND coalesce(order_year, 0) NOT BETWEEN 2023 AND 2027
        THEN 'outside_calendar'
    ELSE 'reported'
END AS outcome, count(*) AS line_count, sum(line_total) AS amount
FROM (
    SELECT order_id, status, seller_id, year(stg_orders.created_at) AS order_year, line_total,
        unnest(['rpt_daily_revenue', 'rpt_product_performance', 'rpt_seller_ranking']) AS report
    FROM stg_order_items
    LEFT JOIN stg_orders USING (order_id)
    LEFT JOIN shop_products USING (product_id)
)
GROUP BY report, outcome
