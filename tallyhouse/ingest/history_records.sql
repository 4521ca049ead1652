-- uses: history_cells
SELECT table_name, file_name, line_no, line,
    map_from_entries(list((column_name, valid_cell))) AS cells
FROM history_cells
GROUP BY ALL
