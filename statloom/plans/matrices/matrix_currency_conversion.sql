SELECT source_id, region, cell_date, value, base_date AS quote_date, value / base_price AS converted
FROM {current_cells}
ASOF LEFT JOIN {base_quote_prices} ON cell_date >= base_date
