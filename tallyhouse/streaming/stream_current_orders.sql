-- uses: stg_orders
SELECT *
FROM stg_orders
JOIN (SELECT order_id, count(user_id) AS rows_seen FROM raw_orders GROUP BY ALL) USING (order_id)
