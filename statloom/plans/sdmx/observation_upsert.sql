SELECT dataset_id, region_code, type_code, goods_code, month_start, value, delivery_id, fetched_at, first_fetched_at
FROM {current_observations}
JOIN (
    SELECT dataset_id, region_code, type_code, goods_code, month_start, min(fetched_at) AS first_fetched_at
    FROM {valid_entries}
    GROUP BY ALL
) USING (dataset_id, region_code, type_code, goods_code, month_start)
