SELECT source_id, date_from, indicator_name AS indicator, value,
    row_number() OVER (ORDER BY date_from DESC, indicator_name DESC NULLS LAST, source_id) AS ordinal
FROM {current_points}
LEFT JOIN source_catalog USING (source_id)
