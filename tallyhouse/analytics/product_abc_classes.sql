-- uses: fact_orders
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_position,
        sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM (
        SELECT product_id, coalesce(sum(total_amount), 0) AS revenue
        FROM shop_products
        LEFT JOIN fact_orders ON product_key = product_id AND status <> 'cancelled'
        GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_position, so_far / nullif(total, 0) AS cumulative_share, CASE
    WHEN revenue = 0 THEN 'unsold'
    WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
    WHEN 100 * (so_far - revenue) < 95 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
