-- uses: sold_items
SELECT category_id, count(*) AS line_count, avg(discount) AS mean_discount,
    avg(quantity) AS mean_quantity,
    if(max(discount) - min(discount) >= 0.000001, regr_slope(quantity, discount), NULL) AS slope,
    if(slope IS NULL, NULL, regr_intercept(quantity, discount)) AS intercept,
    if(slope IS NULL OR min(quantity) = max(quantity), NULL, corr(quantity, discount) ** 2)
        AS r_squared
FROM (
    SELECT category_id, quantity, 1 - unit_price / base_price AS discount
    FROM sold_items JOIN shop_products USING (product_id)
    WHERE unit_price > 0 AND base_price > 0
)
GROUP BY category_id
