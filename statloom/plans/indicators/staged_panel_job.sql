WITH newest_files AS (
    SELECT file_id FROM staged_csv
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY landed_at DESC, file_id DESC) = 1
), newest_sheets AS (
    SELECT source_id, sheet_id FROM sheet_rows
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY landed_at DESC, sheet_id DESC) = 1
)
SELECT source_id, indicator_name AS indicator, CAST(NULL AS VARCHAR) AS region, value, date_from, date_to
FROM {csv_points}
JOIN newest_files USING (file_id)
JOIN source_catalog USING (source_id)
UNION ALL
SELECT source_id, indicator_name, region, value, date_from, date_to
FROM {regional_intervals}
JOIN newest_sheets USING (source_id, sheet_id)
JOIN source_catalog USING (source_id)
WHERE layout = 'matrix'
