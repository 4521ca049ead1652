-- uses: valid_statuses, valid_payment_methods
WITH tested AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN status IS NULL THEN 'null_status'
        WHEN status NOT IN (FROM valid_statuses) THEN 'bad_status'
        WHEN coalesce(payment_method, '') NOT IN (FROM valid_payment_methods)
            THEN 'bad_payment_method'
    END AS fault
    FROM raw_orders
)
SELECT _loaded_at::DATE AS load_date,
    coalesce(fault, if(copy_no = 1, 'accepted', 'duplicate')) AS outcome, count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY fault, order_id, _loaded_at) AS copy_no FROM tested)
GROUP BY ALL
