SELECT dataset_id, region_code, type_code, goods_code, month_start, region, value,
    CAST(rank() OVER (PARTITION BY dataset_id, type_code, goods_code, month_start ORDER BY value DESC) AS INTEGER)
        AS value_rank,
    count(*) OVER (PARTITION BY dataset_id, type_code, goods_code, month_start) AS regions
FROM {current_observations}
JOIN (
    SELECT code AS region_code, min(member_name) AS region
    FROM dimension_members
    WHERE dim_role = 'region' AND NOT {is_rollup(member_name)}
    GROUP BY code
) USING (region_code)
QUALIFY value_rank <= 3
