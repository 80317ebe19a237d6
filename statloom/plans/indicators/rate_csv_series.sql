SELECT file_id, source_id, value, date_from, date_to
FROM {csv_points}
WHERE layout = 'rate'
