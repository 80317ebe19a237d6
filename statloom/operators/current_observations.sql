SELECT dataset_id, region_code, type_code, goods_code, month_start, value, fetched_at, delivery_id,
    year(month_start) * 12 + month(month_start) AS month_no
FROM {valid_entries}
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, region_code, type_code, goods_code, month_start
    ORDER BY fetched_at DESC, record_id DESC, obs_pos DESC
) = 1
