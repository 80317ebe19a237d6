WITH cells AS (
    SELECT sheet_id, row_no, col_pos, row_label, date_from AS cell_date, {decimal(cells[col_pos])} AS amount
    FROM (SELECT DISTINCT * FROM sheet_rows)
    JOIN {date_columns} USING (sheet_id)
    WHERE row_no >= 3
), rollups AS (
    SELECT *, lead(row_no) OVER (PARTITION BY sheet_id, col_pos ORDER BY row_no) AS next_rollup
    FROM cells
    WHERE {is_rollup(row_label)}
)
SELECT u.sheet_id, u.row_no, u.col_pos, u.row_label, u.cell_date, CAST(u.amount AS DOUBLE) AS stated,
    CAST(coalesce(sum(r.amount), 0) AS DOUBLE) AS summed, count(r.row_no) - count(r.amount) AS missing_cells,
    abs(u.amount - coalesce(sum(r.amount), 0)) < 0.05 AS agrees
FROM rollups u
LEFT JOIN (SELECT * FROM cells WHERE NOT {is_rollup(row_label)}) r
    ON r.sheet_id = u.sheet_id AND r.col_pos = u.col_pos
    AND (u.row_label LIKE '%ФЕДЕРАЦИЯ' OR (r.row_no > u.row_no AND coalesce(r.row_no < u.next_rollup, true)))
WHERE u.amount IS NOT NULL
GROUP BY u.sheet_id, u.row_no, u.col_pos, u.row_label, u.cell_date, u.amount
