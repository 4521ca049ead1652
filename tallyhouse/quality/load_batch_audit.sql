WITH classed AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'keyless'
        WHEN _loaded_at = min(_loaded_at) OVER (PARTITION BY order_id) THEN 'new'
        WHEN _loaded_at > min(_loaded_at) OVER (
            PARTITION BY order_id, user_id, status, shipping_fee, payment_method, created_at,
                updated_at
        ) THEN 'replayed'
        ELSE 'changed'
    END AS class
    FROM raw_orders
)
SELECT _loaded_at AS loaded_at, count(*) AS row_count,
    count(*) FILTER (class = 'keyless') AS keyless_rows,
    count(*) FILTER (class = 'new') AS new_rows,
    count(*) FILTER (class = 'replayed') AS replayed_rows,
    count(*) FILTER (class = 'changed') AS changed_rows,
    count(*) FILTER (updated_at + INTERVAL 48 HOUR < _loaded_at) AS late_rows,
    (epoch_us(_loaded_at) - epoch_us(lag(_loaded_at) OVER (ORDER BY _loaded_at))) // 1000000
        AS seconds_since_previous
FROM classed
GROUP BY _loaded_at
