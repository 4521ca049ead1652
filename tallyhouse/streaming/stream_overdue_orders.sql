SELECT order_id, min(_loaded_at) AS first_seen_at, first_seen_at + INTERVAL 72 HOUR AS deadline,
    min(_loaded_at) FILTER (status IN ('shipped', 'delivered', 'returned', 'cancelled'))
        AS settled_at
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING deadline < (SELECT max(_loaded_at) FROM raw_orders WHERE order_id IS NOT NULL)
    AND (settled_at IS NULL OR settled_at > deadline)
