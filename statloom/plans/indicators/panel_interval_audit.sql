SELECT source_id, count(date_from) AS panel_rows, count(DISTINCT region) AS regions,
    count(date_from) - count(value) AS null_values,
    count(*) FILTER (date_to = date_from) AS empty_intervals,
    count(*) FILTER (date_to < date_from) AS reversed_intervals,
    count(*) FILTER (occurrence = 2) AS repeated_keys,
    min(date_from) AS first_date, max(date_from) AS last_date
FROM source_catalog
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY source_id, region, date_from) AS occurrence FROM {staged_panel_job}
) USING (source_id)
GROUP BY source_id
