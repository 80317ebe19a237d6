WITH early_records AS (SELECT * FROM sdmx_series WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
known AS (WITH sdmx_series AS (SELECT * FROM early_records) SELECT * FROM {current_observations})
SELECT dataset_id, region_code, type_code, goods_code, month_start, known.value AS known_value,
    known.fetched_at AS known_at, latest.value AS final_value, known.value <> latest.value AS revised
FROM known
JOIN {current_observations} latest USING (dataset_id, region_code, type_code, goods_code, month_start)
