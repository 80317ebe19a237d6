WITH centred AS (
    SELECT *, median(value) OVER series AS median_value
    FROM {current_observations}
    WINDOW series AS (PARTITION BY dataset_id, region_code, type_code, goods_code)
    QUALIFY count(*) OVER series >= 12
)
SELECT dataset_id, region_code, type_code, goods_code, month_start, value, median_value,
    median(abs(value - median_value)) OVER (PARTITION BY dataset_id, region_code, type_code, goods_code) AS mad
FROM centred
QUALIFY 0.6745 * abs(value - median_value) > 3.5 * mad
