SELECT source_id, date_from AS point_date, price, base_date, price / base_price AS cross_rate
FROM {current_points}
JOIN source_catalog USING (source_id)
ASOF LEFT JOIN {base_quote_prices} ON date_from >= base_date
WHERE layout = 'quote' AND price > 0
    AND source_id IS DISTINCT FROM (SELECT min(source_id) FROM source_catalog WHERE physical_name = 'base_quote')
