WITH cells AS (SELECT * FROM {current_cells})
SELECT source_id, region, cell_date, value, sheet_id
FROM (SELECT DISTINCT source_id, region FROM cells)
JOIN (SELECT DISTINCT source_id, cell_date FROM cells) USING (source_id)
LEFT JOIN cells USING (source_id, region, cell_date)
