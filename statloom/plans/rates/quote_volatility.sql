WITH prices AS (
    SELECT source_id, date_from AS point_date, price,
        price / lag(price) OVER (PARTITION BY source_id ORDER BY date_from) AS price_ratio
    FROM {current_points}
    JOIN source_catalog USING (source_id)
    WHERE layout = 'quote' AND price > 0
)
SELECT *, CASE WHEN count(price_ratio) OVER recent = 20 THEN stddev_samp(ln(price_ratio)) OVER recent END AS volatility,
    price / max(price) OVER (PARTITION BY source_id ORDER BY point_date) AS peak_ratio
FROM prices
WINDOW recent AS (PARTITION BY source_id ORDER BY point_date ROWS 19 PRECEDING)
