SELECT row_id, source_id, point_date, units, value,
    CASE
        WHEN point_date IS NULL THEN 'bad_date'
        WHEN value IS NULL THEN 'bad_number'
        WHEN row_id IN (SELECT row_id FROM {current_points}) THEN 'current'
        ELSE 'superseded'
    END AS status
FROM (
    SELECT DISTINCT row_id, source_id, {date(date_text)} AS point_date, {number(units_text)} AS units,
        {number(value_text)} AS value
    FROM rate_rows
)
