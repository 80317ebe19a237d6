SELECT selection_id, record_id, obs_pos, region_code, type_code, month_start, value
FROM {selected_entries}
