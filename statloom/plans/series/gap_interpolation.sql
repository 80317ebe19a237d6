WITH observations AS (SELECT * FROM {current_observations}),
calendar AS (
    SELECT dataset_id, region_code, type_code, goods_code, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM observations
    GROUP BY dataset_id, region_code, type_code, goods_code
), neighbours AS (
    SELECT dataset_id, region_code, type_code, goods_code, c.month_no,
        max((o.month_no, value)) FILTER (o.month_no <= c.month_no) AS earlier,
        min((o.month_no, value)) FILTER (o.month_no >= c.month_no) AS later
    FROM calendar c
    JOIN observations o USING (dataset_id, region_code, type_code, goods_code)
    GROUP BY dataset_id, region_code, type_code, goods_code, c.month_no
)
SELECT dataset_id, region_code, type_code, goods_code, make_date((month_no - 1) // 12, (month_no - 1) % 12 + 1, 1) AS month_start,
    earlier[2] + (later[2] - earlier[2]) * (month_no - earlier[1]) / greatest(later[1] - earlier[1], 1) AS value,
    earlier[1] <> month_no AS filled
FROM neighbours
