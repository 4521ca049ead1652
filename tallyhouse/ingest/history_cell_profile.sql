-- uses: history_cells
SELECT table_name, column_name, count(*) FILTER (cell IS NULL) AS missing_cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(*) FILTER (cell <> '' AND valid_cell IS NULL) AS malformed_cells,
    count(valid_cell) AS valid_cells
FROM history_cells
GROUP BY ALL
