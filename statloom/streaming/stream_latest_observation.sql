SELECT dataset_id, region_code, type_code, goods_code, month_start, value, fetched_at,
    lag(month_start) OVER series AS previous_month, lag(value) OVER series AS previous_value
FROM {current_observations}
WINDOW series AS (PARTITION BY dataset_id, region_code, type_code, goods_code ORDER BY month_start)
QUALIFY lead(month_start) OVER series IS NULL
