SELECT record_id, obs_pos, delivery_id,
    CASE
        WHEN region_code IS NULL OR type_code IS NULL THEN 'bad_key'
        WHEN NOT region_known THEN 'unknown_region'
        WHEN NOT type_known THEN 'unknown_type'
        WHEN {year(year_text)} IS NULL THEN 'bad_year'
        WHEN month_start IS NULL THEN 'bad_month'
        WHEN value IS NULL THEN 'bad_number'
    END AS reason,
    value_text
FROM {obs_entries}
JOIN {decoded_records} USING (record_id, delivery_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT record_id, 0, delivery_id, 'no_obs', NULL FROM sdmx_series WHERE coalesce(len(obs), 0) = 0
