SELECT record_id, delivery_id, region, type_indicator,
    CASE WHEN region_known AND type_known THEN 'decoded' ELSE 'waiting' END AS status
FROM {decoded_records}
