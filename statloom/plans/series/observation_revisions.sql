WITH sightings AS (
    SELECT * FROM {valid_entries}
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, region_code, type_code, goods_code, month_start, fetched_at ORDER BY record_id DESC, obs_pos DESC
    ) = 1
), starts AS (
    SELECT * FROM sightings
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY dataset_id, region_code, type_code, goods_code, month_start ORDER BY fetched_at
    )
)
SELECT dataset_id, region_code, type_code, goods_code, month_start, CAST(row_number() OVER history AS INTEGER) AS version_no,
    value, lag(value) OVER history AS previous_value, fetched_at AS known_from, lead(fetched_at) OVER history AS known_to
FROM starts
WINDOW history AS (PARTITION BY dataset_id, region_code, type_code, goods_code, month_start ORDER BY fetched_at)
