SELECT sheet_id, row_no, col_pos, source_id, row_label AS region, {number(cells[col_pos])} AS value,
    date_from, date_to, landed_at
FROM (SELECT DISTINCT * FROM sheet_rows)
JOIN {date_columns} USING (sheet_id)
WHERE row_no >= 3 AND NOT {is_rollup(row_label)}
