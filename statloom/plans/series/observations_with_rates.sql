WITH observations AS (SELECT * FROM {current_observations}),
base AS (
    SELECT date_from, value AS rate
    FROM {current_points}
    WHERE source_id = (SELECT min(source_id) FROM source_catalog WHERE physical_name = 'base_rate')
), days AS (
    SELECT month_start, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT month_start FROM observations)
), rates AS (
    SELECT month_start, avg(rate) AS mean_rate, arg_max(rate, day) AS close_rate
    FROM days
    ASOF JOIN base ON day >= date_from
    GROUP BY month_start
)
SELECT dataset_id, region_code, type_code, goods_code, month_start, value, mean_rate, close_rate
FROM observations
LEFT JOIN rates USING (month_start)
