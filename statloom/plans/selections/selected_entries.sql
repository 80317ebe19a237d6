WITH wanted AS (
    SELECT selection_id, dataset_id,
        list(code) FILTER (dim_role = 'region') AS regions, list(code) FILTER (dim_role = 'type') AS types,
        list(code) FILTER (dim_role = 'month') AS months, list(code) FILTER (dim_role = 'year') AS years
    FROM {readable_selections}
    LEFT JOIN dimension_members ON list_contains(filters, member_key)
    GROUP BY selection_id, dataset_id
)
SELECT selection_id, e.*
FROM wanted
JOIN {obs_entries} e USING (dataset_id)
WHERE (regions IS NULL OR list_contains(regions, region_code))
    AND (types IS NULL OR list_contains(types, type_code))
    AND (months IS NULL OR list_contains(months, period))
    AND (years IS NULL OR list_contains(years, year_text))
