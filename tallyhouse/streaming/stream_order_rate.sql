-- uses: valid_statuses
WITH changes AS (
    SELECT DISTINCT order_id, status, updated_at
    FROM raw_orders
    WHERE order_id IS NOT NULL AND status IN (FROM valid_statuses)
        AND updated_at BETWEEN _loaded_at - INTERVAL 72 HOUR AND _loaded_at
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, status, count(*) AS event_count
FROM (
    SELECT status,
        time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM changes
)
GROUP BY ALL
