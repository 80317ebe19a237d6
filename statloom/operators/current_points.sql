-- Per source and valid date, the valid number that landed last, and its price per unit.
SELECT source_id, date_from, value, value / CASE WHEN units > 0 THEN units ELSE 1 END AS price, row_id
FROM (SELECT *, {date(date_text)} AS date_from, {number(value_text)} AS value, {number(units_text)} AS units FROM rate_rows)
WHERE date_from IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id, date_from ORDER BY landed_at DESC, row_id DESC) = 1
