SELECT sheet_id, col_pos, date_from,
    lead(date_from, 1, DATE '2025-01-01') OVER (PARTITION BY sheet_id ORDER BY date_from, col_pos) AS date_to
FROM (
    SELECT sheet_id, col_pos, {date(title)} AS date_from
    FROM (
        SELECT DISTINCT sheet_id, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_pos, unnest(cells) AS title
        FROM sheet_rows
        WHERE row_no = 2
    )
)
WHERE date_from IS NOT NULL
