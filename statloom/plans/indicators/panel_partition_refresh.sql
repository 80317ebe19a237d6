WITH touched AS (
    SELECT source_id, false AS regional FROM staged_csv WHERE landed_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
    UNION
    SELECT source_id, true FROM sheet_rows WHERE landed_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT p.*, CASE WHEN t.source_id IS NULL THEN 1 ELSE 2 END AS load_no
FROM {staged_panel_job} p
LEFT JOIN touched t ON t.source_id = p.source_id AND t.regional = (p.region IS NOT NULL)
