-- uses: fact_orders, dim_date
WITH lines AS (
    FROM fact_orders JOIN dim_date USING (date_key) WHERE status = 'delivered'
), days AS (
    SELECT seller_key, full_date, sum(total_amount) AS revenue
    FROM lines WHERE seller_key IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, full_date, sum(total_amount) FROM lines GROUP BY full_date
)
SELECT today.*, avg(recent.revenue) AS avg_revenue, count(*)::INT AS day_count,
    abs(today.revenue - avg_revenue) / avg_revenue AS deviation,
    5 * abs(today.revenue * day_count - sum(recent.revenue)) > 4 * sum(recent.revenue) AS is_anomaly
FROM days AS today
JOIN days AS recent ON recent.seller_key IS NOT DISTINCT FROM today.seller_key
    AND recent.full_date BETWEEN today.full_date - 8 AND today.full_date
GROUP BY today.seller_key, today.full_date, today.revenue
