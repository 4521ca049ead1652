WITH placed AS (
    SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders
    WHERE status <> 'cancelled' AND created_at IS NOT NULL
), activity AS (
    SELECT cohort_month, datediff('month', cohort_month, created_at)::INT AS months_since,
        count(DISTINCT user_id) AS active_users,
        coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS revenue
    FROM placed LEFT JOIN shop_order_items USING (order_id)
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_users,
    active_users / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
        AS cumulative_revenue_per_user
FROM activity
JOIN (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
) USING (cohort_month)
