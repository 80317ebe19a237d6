WITH keys AS (
    SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY record_id) AS ordinal,
        record_id AS key_record_id, series_key[1].code AS region_code, attrs[2].attr_text AS period_text
    FROM (SELECT DISTINCT * FROM sdmx_series)
), entries AS (
    SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY record_id, obs_pos) AS ordinal,
        record_id AS obs_record_id, year_text, value_text
    FROM {obs_entries}
)
SELECT *, key_record_id = obs_record_id AS aligned
FROM keys
JOIN entries USING (delivery_id, ordinal)
