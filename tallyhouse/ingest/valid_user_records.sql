-- uses: user_records
SELECT * EXCLUDE (file_name, line_no, line)
FROM user_records
WHERE user_id IS NOT NULL AND email IS NOT NULL AND gender IN ('male', 'female', 'other')
