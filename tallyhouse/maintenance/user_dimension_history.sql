WITH staged AS (
    SELECT DISTINCT ON (user_id) *
    FROM raw_users
    WHERE user_id IS NOT NULL AND email IS NOT NULL
    ORDER BY _loaded_at DESC, name DESC, email DESC, phone DESC, city DESC, gender DESC
), unchanged AS (
    SELECT user_id, name, email, phone, city, gender FROM staged
    INTERSECT
    SELECT user_id, name, email, phone, city, gender FROM shop_users
)
SELECT user_id, 1 AS version_no, name, email, phone, city, gender, _loaded_at AS valid_from,
    if(stays, NULL, TIMESTAMP '2025-02-01 01:00:00') AS valid_to, stays AS is_current
FROM (SELECT *, user_id IN (SELECT user_id FROM unchanged) AS stays FROM staged)
UNION ALL
SELECT user_id, if(user_id IN (SELECT user_id FROM staged), 2, 1), name, email, phone, city, gender,
    TIMESTAMP '2025-02-01 01:00:00', NULL, true
FROM shop_users ANTI JOIN unchanged USING (user_id)
