-- uses: category_sales
SELECT full_date, category_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(total_amount) AS revenue, sum(if(status = 'returned', total_amount, 0)) AS returned_revenue
FROM category_sales
GROUP BY ALL
