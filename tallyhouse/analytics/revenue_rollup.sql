-- uses: category_sales
SELECT period, grouping(category_name) = 1 AS all_categories, category_name,
    sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_key) AS buyer_count
FROM (
    SELECT *,
        unnest([strftime(full_date, '%Y-%m'), year || '-Q' || quarter, year::VARCHAR, 'all'])
            AS period
    FROM category_sales
)
GROUP BY period, ROLLUP (category_name)
