-- uses: history_records
SELECT file_name, line_no, line, cells['user_id']::BIGINT AS user_id, cells['name'] AS name,
    cells['email'] AS email, cells['phone'] AS phone, cells['city'] AS city,
    cells['gender'] AS gender, cells['created_at']::TIMESTAMP AS created_at
FROM history_records
WHERE table_name = 'users'
