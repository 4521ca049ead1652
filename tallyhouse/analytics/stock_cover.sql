-- uses: sold_items
SELECT product_id, seller_id, stock, max(sold_on) AS last_sold_on,
    coalesce(sum(quantity) FILTER (sold_on >= DATE '2025-01-04'), 0)::BIGINT AS units_28d,
    if(units_28d > 0, 28 * if(stock < 0, 0, stock::BIGINT) / units_28d, NULL) AS days_of_cover
FROM shop_products
LEFT JOIN (
    SELECT product_id, quantity, created_at::DATE AS sold_on
    FROM sold_items
    WHERE created_at < TIMESTAMP '2025-02-01'
) USING (product_id)
WHERE is_active
GROUP BY product_id, seller_id, stock
