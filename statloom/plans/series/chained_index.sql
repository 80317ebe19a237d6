WITH runs AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY dataset_id, region_code, type_code, goods_code ORDER BY month_no) AS run
    FROM {current_observations}
    WHERE type_code = '01' AND value > 0
)
SELECT dataset_id, region_code, type_code, goods_code, month_start, value,
    CAST(min(month_start) OVER so_far - INTERVAL 1 MONTH AS DATE) AS base_month,
    100 * exp(sum(ln(value / 100)) OVER so_far) AS chained
FROM runs
WINDOW so_far AS (PARTITION BY dataset_id, region_code, type_code, goods_code, run ORDER BY month_no)
