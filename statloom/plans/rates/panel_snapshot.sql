WITH points AS (
    SELECT 'rate' AS origin, source_id, '' AS region, date_from, value FROM {current_points}
    UNION ALL
    SELECT 'matrix', source_id, region, cell_date, value FROM {current_cells}
), quarter_ends AS (
    SELECT CAST(quarter AS DATE) - 1 AS snapshot_date
    FROM generate_series(DATE '1900-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) AS quarters (quarter)
)
SELECT origin, source_id, region, snapshot_date, max(date_from) AS date_from, arg_max(value, date_from) AS value
FROM points
JOIN quarter_ends ON date_from <= snapshot_date
GROUP BY origin, source_id, region, snapshot_date
