WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || lower(trim(email, ' ')) AS contact
    FROM shop_users WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT user_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM shop_users WHERE regexp_matches(phone, '[1-9]')
), reached AS (
    SELECT user_id, user_id AS other FROM shop_users
    UNION
    SELECT reached.user_id, there.user_id
    FROM reached
    JOIN contacts AS here ON here.user_id = reached.other
    JOIN contacts AS there ON there.contact = here.contact
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
