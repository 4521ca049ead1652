-- uses: valid_user_records
SELECT DISTINCT ON (email) *, TIMESTAMP '2025-02-01 01:00:00' AS _loaded_at
FROM valid_user_records
ORDER BY ALL NULLS FIRST
