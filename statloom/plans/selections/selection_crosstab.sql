WITH listed AS (
    SELECT selection_id, 'line' AS axis, generate_subscripts(line_ids, 1) AS pos, unnest(line_ids) AS dim_id
    FROM {readable_selections}
    UNION ALL
    SELECT selection_id, 'column', generate_subscripts(column_ids, 1), unnest(column_ids) FROM {readable_selections}
), roles AS (
    SELECT selection_id, axis, pos,
        list_position(['region', 'type', 'month', 'year'], arg_min(dim_role, member_key)) AS role_no
    FROM listed
    JOIN dimension_members ON starts_with(member_key, dim_id || '_')
    GROUP BY selection_id, axis, pos
), axes AS (
    SELECT selection_id,
        list(role_no ORDER BY pos) FILTER (axis = 'line') AS line_roles,
        list(role_no ORDER BY pos) FILTER (axis = 'column') AS column_roles
    FROM roles
    WHERE role_no IS NOT NULL
    GROUP BY selection_id
), entries AS (
    SELECT *, [region_code, type_code, period, year_text] AS texts
    FROM {selected_entries}
    WHERE region_code IS NOT NULL AND type_code IS NOT NULL AND month_start IS NOT NULL AND value IS NOT NULL
)
SELECT selection_id, goods_code,
    coalesce(array_to_string(list_select(texts, line_roles), '|'), '') AS line_key,
    coalesce(array_to_string(list_select(texts, column_roles), '|'), '') AS column_key,
    arg_max(value, (fetched_at, record_id, obs_pos)) AS value, count(*) AS entries
FROM entries
LEFT JOIN axes USING (selection_id)
GROUP BY 1, 2, 3, 4
