-- uses: valid_statuses
WITH states AS (
    SELECT DISTINCT order_id, updated_at, status
    FROM raw_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IN (FROM valid_statuses)
), moves AS (
    SELECT lag(status) OVER in_time AS from_status, status AS to_status,
        (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER in_time)) // 1000000 AS duration
    FROM states
    WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at, status)
)
SELECT from_status, to_status, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(duration ORDER BY duration)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(duration) AS max_seconds
FROM moves
WHERE from_status <> to_status
GROUP BY from_status, to_status
