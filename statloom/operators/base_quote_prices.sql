SELECT date_from AS base_date, price AS base_price
FROM {current_points}
WHERE price > 0 AND source_id = (SELECT min(source_id) FROM source_catalog WHERE physical_name = 'base_quote')
