WITH trends AS (
    SELECT *, month(month_start) AS month_of_year,
        CASE WHEN count(*) OVER centred = 13 THEN
            (sum(value) OVER centred - (first(value) OVER centred + last(value) OVER centred) / 2) / 12
        END AS trend
    FROM {current_observations}
    WHERE value > 0
    WINDOW centred AS (
        PARTITION BY dataset_id, region_code, type_code, goods_code ORDER BY month_no RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING
    )
), factors AS (
    SELECT *, raw / avg(raw) OVER series AS factor
    FROM (SELECT dataset_id, region_code, type_code, goods_code, month_of_year, avg(value / trend) AS raw FROM trends GROUP BY ALL)
    WINDOW series AS (PARTITION BY dataset_id, region_code, type_code, goods_code)
    QUALIFY count(raw) OVER series = 12
)
SELECT dataset_id, region_code, type_code, goods_code, month_start, value, trend, factor, value / factor AS adjusted
FROM trends
JOIN factors USING (dataset_id, region_code, type_code, goods_code, month_of_year)
