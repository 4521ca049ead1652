-- uses: category_sales
WITH sold AS (
    SELECT category_name, full_date, sum(total_amount) AS amount FROM category_sales GROUP BY ALL
), grid AS (
    SELECT category_name,
        unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM sold
    GROUP BY category_name
), days AS (
    SELECT grid.*, coalesce(amount, 0) AS revenue
    FROM grid
    LEFT JOIN sold ON sold.category_name IS NOT DISTINCT FROM grid.category_name
        AND sold.full_date = grid.full_date
)
SELECT *, sum(revenue) OVER (by_day ROWS 6 PRECEDING) / 7 AS revenue_7d_avg,
    lag(revenue, 7) OVER by_day AS revenue_week_before,
    sum(revenue) OVER (
        PARTITION BY category_name, date_trunc('month', full_date) ORDER BY full_date
    ) AS month_to_date
FROM days
WINDOW by_day AS (PARTITION BY category_name ORDER BY full_date)
