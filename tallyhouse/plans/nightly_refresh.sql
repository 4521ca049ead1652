-- uses: lines_after_ingest
SELECT strftime(created_at, '%Y%m%d')::INT AS date_key, status, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(*) - count(seller_id) AS lines_without_seller,
    sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM lines_after_ingest
LEFT JOIN (SELECT product_id, seller_id FROM shop_products WHERE base_price > 0) USING (product_id)
GROUP BY ALL
