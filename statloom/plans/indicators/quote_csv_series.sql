SELECT file_id, source_id, value, value / CASE WHEN units > 0 THEN units ELSE 1 END AS unit_value, date_from, date_to
FROM {csv_points}
WHERE layout = 'quote'
