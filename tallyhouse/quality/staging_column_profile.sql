WITH cells AS (
    SELECT 'raw_users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(n - filled)::BIGINT AS null_count,
    count(cell) AS distinct_count, count(*) FILTER (filled > 1) AS repeated_values,
    max(filled) AS top_frequency
FROM (SELECT *, count(*) AS n, count(cell) AS filled FROM cells GROUP BY ALL)
GROUP BY ALL
