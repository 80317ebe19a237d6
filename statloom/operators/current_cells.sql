SELECT source_id, region, date_from AS cell_date, value, sheet_id
FROM {regional_intervals}
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_id, region, date_from ORDER BY landed_at DESC, sheet_id DESC, row_no DESC, col_pos DESC
) = 1
