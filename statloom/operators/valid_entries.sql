SELECT *
FROM {obs_entries}
WHERE region_code IS NOT NULL AND type_code IS NOT NULL AND month_start IS NOT NULL AND value IS NOT NULL
