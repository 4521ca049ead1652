-- uses: baskets
WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), held AS (
    SELECT order_id, [product_id] AS ids FROM baskets
    UNION ALL
    SELECT held.order_id, list_append(ids, product_id)
    FROM held JOIN baskets ON baskets.order_id = held.order_id AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, (FROM total) / 10000)
), sets AS (
    SELECT ids, count(*) AS order_count FROM held WHERE len(ids) > 1 GROUP BY ids
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, order_count,
    order_count / (FROM total) AS support,
    NOT EXISTS (
        FROM sets AS larger WHERE larger.ids <> sets.ids AND list_has_all(larger.ids, sets.ids)
    ) AS is_maximal
FROM sets
