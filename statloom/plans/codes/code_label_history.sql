WITH sightings AS (
    SELECT * FROM {code_entries}
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, concept, code, fetched_at ORDER BY list_id, code_pos) = 1
), starts AS (
    SELECT * FROM sightings
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY dataset_id, concept, code ORDER BY fetched_at)
)
SELECT dataset_id, concept, code, CAST(row_number() OVER history AS INTEGER) AS version_no, label,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY dataset_id, concept, code ORDER BY fetched_at)
