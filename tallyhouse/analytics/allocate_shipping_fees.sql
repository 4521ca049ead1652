-- uses: fact_orders
WITH in_cents AS (
    SELECT *, (abs(coalesce(shipping_fee, 0)) * 100)::HUGEINT AS fee,
        (total_amount * 100)::HUGEINT AS cents, sum(cents) OVER (PARTITION BY order_id) AS whole
    FROM fact_orders
), shares AS (
    SELECT *, fee * cents // whole AS floored, fee * cents % whole AS lost FROM in_cents
), ranked AS (
    SELECT *, row_number() OVER (one_order ORDER BY lost DESC, order_item_key) AS place,
        fee - sum(floored) OVER one_order AS left_over
    FROM shares
    WINDOW one_order AS (PARTITION BY order_id)
)
SELECT order_item_key, order_id, product_key, seller_key, total_amount,
    ((floored + (place <= left_over)::INT)::BIGINT * if(shipping_fee < 0, -0.01, 0.01))
        ::DECIMAL(10, 2) AS allocated_fee
FROM ranked
