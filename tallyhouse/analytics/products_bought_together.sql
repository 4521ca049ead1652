-- uses: baskets
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.n AS orders_a, b.n AS orders_b, count(*) / a.n AS confidence_ab,
    count(*) / b.n AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
