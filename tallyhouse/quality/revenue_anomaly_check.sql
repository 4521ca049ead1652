-- uses: fact_orders, dim_date
SELECT *, abs(revenue - avg_revenue) / avg_revenue AS deviation, deviation > 0.8 AS is_anomaly
FROM (
    SELECT max(full_date) AS full_date, arg_max(amount, full_date) AS revenue,
        avg(amount) AS avg_revenue, count(*)::INT AS day_count
    FROM (
        SELECT full_date, sum(total_amount) AS amount
        FROM fact_orders JOIN dim_date USING (date_key)
        WHERE status = 'delivered' AND full_date >= DATE '2025-01-17'
        GROUP BY ALL
    )
)
WHERE day_count > 0
