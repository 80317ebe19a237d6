WITH base AS (SELECT * FROM {base_quote_prices}),
moves AS (
    SELECT o.*, ln(now.base_price / earlier.base_price) AS move
    FROM {current_observations} o
    ASOF JOIN base now ON month_start >= now.base_date
    ASOF JOIN base earlier ON CAST(month_start - INTERVAL 1 MONTH AS DATE) >= earlier.base_date
    WHERE type_code = '01' AND value BETWEEN 50 AND 200
)
SELECT dataset_id, region_code, type_code, goods_code, CAST(count(*) AS INTEGER) AS months,
    regr_slope(value, move) AS slope, regr_intercept(value, move) AS intercept
FROM moves
GROUP BY dataset_id, region_code, type_code, goods_code
HAVING count(*) >= 24 AND min(move) < max(move)
