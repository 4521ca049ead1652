-- uses: sold_items
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id))::INT AS city_rank,
    * EXCLUDE (city)
FROM (
    SELECT nullif(lower(trim(u.city, ' ')), '') AS city, product_id, p.name AS product_name,
        sum(amount) AS revenue, sum(quantity)::BIGINT AS units,
        count(DISTINCT user_id) AS buyer_count
    FROM sold_items
    JOIN shop_products AS p USING (product_id)
    LEFT JOIN shop_users AS u USING (user_id)
    GROUP BY ALL
)
QUALIFY city_rank <= 10
