WITH loads AS (
    SELECT DISTINCT ON (order_id, _loaded_at) *
    FROM raw_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, user_id DESC, status DESC NULLS LAST
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at)
        - row_number() OVER (PARTITION BY order_id, status ORDER BY _loaded_at) AS run
    FROM loads
), periods AS (
    SELECT order_id, status, min(_loaded_at) AS valid_from, count(*) AS load_count
    FROM runs
    GROUP BY order_id, status, run
)
SELECT order_id, (row_number() OVER in_time)::INT AS period_no, status, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, load_count
FROM periods
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
