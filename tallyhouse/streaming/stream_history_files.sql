-- uses: item_records, valid_item_records
SELECT file_name, records_read, records_read - coalesce(valid, 0) AS invalid_rows,
    coalesce(written, 0) AS written_rows, coalesce(valid, 0) - written_rows AS repeated_rows
FROM (SELECT file_name, count(*) AS records_read FROM item_records GROUP BY ALL)
LEFT JOIN (
    SELECT file_name, count(*) AS valid FROM valid_item_records GROUP BY ALL
) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS written
    FROM (SELECT min(file_name) AS file_name FROM valid_item_records GROUP BY item_id)
    GROUP BY ALL
) USING (file_name)
