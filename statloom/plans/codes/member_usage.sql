WITH used AS (
    SELECT dataset_id, concept, code, count(DISTINCT record_id) AS records
    FROM (SELECT dataset_id, record_id, unnest(series_key, recursive := true) FROM sdmx_series)
    WHERE concept IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_id, concept, code, coalesce(records, 0) AS records, coalesce(listed, false) AS listed, label
FROM used
FULL JOIN (SELECT *, true AS listed FROM {current_codes}) USING (dataset_id, concept, code)
