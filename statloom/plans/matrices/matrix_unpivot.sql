SELECT sheet_id, row_no, col_pos, source_id, region, value, date_from, date_to
FROM {regional_intervals}
