-- uses: stg_orders
WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(year(min(created_at)), 2023), 1, 1),
        make_date(greatest(year(max(created_at)), 2027), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM stg_orders
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day,
    month(d)::INT AS month, quarter(d)::INT AS quarter, year(d)::INT AS year,
    weekofyear(d)::INT AS week_of_year, dayname(d) AS day_name, monthname(d) AS month_name,
    isodow(d) > 5 AS is_weekend, count(order_id) AS order_count
FROM days LEFT JOIN stg_orders ON created_at::DATE = d
GROUP BY d
