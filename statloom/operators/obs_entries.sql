-- One row per entry of each distinct series record, valid or not.
SELECT *, {month(year_text, period)} AS month_start, {number(value_text)} AS value
FROM (
    SELECT record_id, delivery_id, dataset_id, fetched_at, series_key,
        series_key[1].code AS region_code, series_key[2].code AS type_code,
        coalesce(series_key[3].code, '') AS goods_code, attrs[2].attr_text AS period,
        CAST(generate_subscripts(obs, 1) AS INTEGER) AS obs_pos, unnest(obs, recursive := true)
    FROM (SELECT DISTINCT * FROM sdmx_series)
)
