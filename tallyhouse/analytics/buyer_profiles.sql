SELECT user_id, (DATE '2025-02-01' - max(created_at)::DATE)::INT AS recency_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS spend
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
WHERE status <> 'cancelled' AND created_at < TIMESTAMP '2025-02-01'
GROUP BY ALL
