SELECT dataset_id, {utc_date(fetched_at)} AS fetch_date, count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (series_key[1].code IS NULL OR series_key[2].code IS NULL) AS bad_keys,
    count(obs_pos) AS observations, count(obs_pos) - count(month_start) AS bad_months,
    count(obs_pos) - count(value) AS bad_numbers
FROM (SELECT DISTINCT * FROM sdmx_series)
LEFT JOIN (SELECT record_id, obs_pos, month_start, value FROM {obs_entries}) USING (record_id)
GROUP BY dataset_id, fetch_date
