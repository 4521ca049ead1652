-- uses: fact_orders
WITH months AS (
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY month_start) AS market_share,
        (rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INT AS revenue_rank
    FROM (
        SELECT seller_key AS seller_id, date_trunc('month', order_created_at)::DATE AS month_start,
            sum(total_amount) AS revenue
        FROM fact_orders
        WHERE status <> 'cancelled' AND seller_key IS NOT NULL AND date_key IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.*, earlier.revenue AS previous_revenue, earlier.revenue_rank AS previous_rank,
    earlier.revenue_rank - this.revenue_rank AS rank_gain
FROM months AS this
LEFT JOIN months AS earlier ON earlier.seller_id = this.seller_id
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
