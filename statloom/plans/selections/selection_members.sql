WITH filters AS (
    SELECT *, CAST(generate_subscripts(filters, 1) AS INTEGER) AS filter_pos, unnest(filters) AS member_key
    FROM {readable_selections}
)
SELECT selection_id, filter_pos,
    nullif(regexp_extract(member_key, '(?s)^([^_]+)_(.+)$', 1), '') AS dim_id,
    nullif(regexp_extract(member_key, '(?s)^([^_]+)_(.+)$', 2), '') AS member_id,
    CASE WHEN list_contains(line_ids, dim_id) THEN 'line' WHEN list_contains(column_ids, dim_id) THEN 'column' END AS axis,
    dim_role, code
FROM filters
LEFT JOIN dimension_members USING (member_key)
