SELECT dataset_id, region_code, type_code, goods_code, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS date_from,
    lead(month_start) OVER series - 1 AS date_to, CAST(lead(month_no) OVER series - month_no - 1 AS INTEGER) AS months
FROM {current_observations}
WINDOW series AS (PARTITION BY dataset_id, region_code, type_code, goods_code ORDER BY month_no)
QUALIFY months > 0
