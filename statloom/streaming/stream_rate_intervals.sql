SELECT source_id, date_from,
    lead(date_from, 1, DATE '2025-01-01') OVER (PARTITION BY source_id ORDER BY date_from) AS date_to, value, row_id
FROM {current_points}
