WITH days AS (
    SELECT d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2025-01-25', INTERVAL 1 DAY) AS series(d)
), versions AS (
    SELECT status, created_at, _loaded_at::DATE AS since,
        lead(_loaded_at::DATE, 1, DATE '9999-12-31') OVER (
            PARTITION BY order_id
            ORDER BY _loaded_at, updated_at NULLS FIRST, user_id, status NULLS FIRST,
                shipping_fee NULLS FIRST, payment_method NULLS FIRST, created_at NULLS FIRST
        ) AS until
    FROM raw_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT full_date, grid.status, count(since) AS open_orders,
    count(*) FILTER (full_date - created_at::DATE > 7) AS aged_orders
FROM (SELECT full_date, unnest(['pending', 'confirmed', 'shipped']) AS status FROM days) AS grid
LEFT JOIN versions ON versions.status = grid.status AND since <= full_date AND full_date < until
GROUP BY ALL
