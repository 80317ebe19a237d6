WITH content AS (
    SELECT file_id, source_id, landed_at, date_from AS point_date, value
    FROM {csv_points}
    QUALIFY row_number() OVER (PARTITION BY file_id, date_from ORDER BY line_no DESC) = 1
), pairs AS (
    SELECT file_id, source_id, lag(file_id) OVER (PARTITION BY source_id ORDER BY landed_at, file_id) AS previous_file_id
    FROM (SELECT DISTINCT file_id, source_id, landed_at FROM content)
    QUALIFY previous_file_id IS NOT NULL
), dates AS (
    SELECT p.*, point_date FROM pairs p JOIN content c ON c.file_id = p.file_id
    UNION
    SELECT p.*, point_date FROM pairs p JOIN content c ON c.file_id = p.previous_file_id
)
SELECT d.file_id, d.point_date, d.source_id, d.previous_file_id,
    CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.value AS old_value, n.value AS new_value
FROM dates d
LEFT JOIN content o ON o.file_id = d.previous_file_id AND o.point_date = d.point_date
LEFT JOIN content n ON n.file_id = d.file_id AND n.point_date = d.point_date
WHERE o.file_id IS NULL OR n.file_id IS NULL OR o.value IS DISTINCT FROM n.value
