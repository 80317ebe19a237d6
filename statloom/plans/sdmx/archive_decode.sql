SELECT record_id, obs_pos, region, type_indicator, goods, value AS indicator_value,
    month_start AS date_from, last_day(month_start) AS date_to
FROM {obs_entries}
JOIN {decoded_records} USING (record_id)
WHERE region_known AND type_known
