WITH observations AS (SELECT * FROM {current_observations}),
periods AS (
    SELECT *, 'quarter' AS grain, 3 AS length, CAST(date_trunc('quarter', month_start) AS DATE) AS date_from FROM observations
    UNION ALL
    SELECT *, 'year', 12, CAST(date_trunc('year', month_start) AS DATE) FROM observations
)
SELECT dataset_id, region_code, type_code, goods_code, grain, date_from,
    CAST(date_from + to_months(length) AS DATE) - 1 AS date_to, CAST(count(*) AS INTEGER) AS months,
    count(*) = length AS complete, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    arg_max(value, month_start) AS close_value
FROM periods
GROUP BY dataset_id, region_code, type_code, goods_code, grain, date_from, length
