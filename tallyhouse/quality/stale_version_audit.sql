-- uses: stg_orders
WITH newest AS (
    SELECT DISTINCT ON (order_id) *,
        min(_loaded_at) OVER (PARTITION BY order_id, updated_at) AS first_loaded_at
    FROM raw_orders
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, _loaded_at DESC, status DESC NULLS LAST
)
SELECT order_id, shown.status AS current_status, shown.updated_at AS current_updated_at,
    shown._loaded_at AS current_loaded_at, newest.status AS newest_status,
    newest.updated_at AS newest_updated_at, first_loaded_at AS newest_first_loaded_at
FROM stg_orders AS shown JOIN newest USING (order_id)
WHERE shown.updated_at IS NULL OR shown.updated_at < newest.updated_at
