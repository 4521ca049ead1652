-- uses: stg_users
SELECT column_name, unique_field, count(*) AS n_records
FROM (
    SELECT 'user_id' AS column_name, user_id::VARCHAR AS unique_field FROM stg_users
    UNION ALL SELECT 'email', email FROM stg_users
)
GROUP BY ALL
HAVING n_records >= 2
