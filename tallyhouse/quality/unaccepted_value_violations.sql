-- uses: stg_orders, valid_statuses, valid_payment_methods
SELECT 'status' AS column_name, status AS value_field, count(*) AS n_records
FROM stg_orders WHERE status NOT IN (FROM valid_statuses) GROUP BY status
UNION ALL
SELECT 'payment_method', payment_method, count(*)
FROM stg_orders WHERE payment_method NOT IN (FROM valid_payment_methods) GROUP BY payment_method
